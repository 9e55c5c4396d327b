"""Statistical models. Spark aggregates the rows; local solvers use only fixed-size summaries."""
