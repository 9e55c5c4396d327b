"""Principal component analysis of all symbols' minute returns. Missing returns are treated as 0."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    xxhash64,
)

from wickwork.models.linear import linear_score
from wickwork.operators.history import daily_return_series
from wickwork.sinks.folders import delete_materialized, materialize

_OVERSAMPLING_VECTORS = 9
_RESIDUAL_TOLERANCE = 5e-4
_MAX_PASSES = 1_000
_LOADINGS_SCHEMA = "factor int, symbol string, factor_variance double, loading double"


def fit_return_factors(candles: DataFrame, num_factors: int = 3) -> DataFrame:
    """Return the leading eigenvalues of the return covariance and each symbol's factor loadings.

    Each factor's loadings form a unit vector with a non-negative sum.
    """
    series = materialize(daily_return_series(candles).filter(size("returns") > 0))
    returns = series.select(
        "symbol",
        "day",
        inline(arrays_zip("minutes", "returns")).alias("minute", "value"),
    )
    num_minutes = returns.select("day", "minute").distinct().count()
    mean, mean_square = (
        try_divide(F.sum(col("value") ** n), lit(num_minutes)) for n in (1, 2)
    )
    symbol_stats = returns.groupBy("symbol").agg(
        mean.alias("mean"), mean_square.alias("mean_square")
    )
    num_symbols, total_variance, scale = symbol_stats.agg(
        count("*"), F.sum(col("mean_square") - col("mean") ** 2), F.sum("mean_square")
    ).first()

    num_factors = min(num_factors, num_symbols)
    if not num_symbols or total_variance <= 1e-13 * scale:
        loadings = candles.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)
    else:
        num_vectors = min(num_factors + _OVERSAMPLING_VECTORS, num_symbols)
        loadings = _fit_subspace_iteration(
            returns, symbol_stats, num_minutes, num_factors, num_vectors
        )
    explained_share = (col("factor_variance") / lit(total_variance)).alias(
        "explained_share"
    )
    return loadings.select(
        "factor", "symbol", "factor_variance", explained_share, "loading"
    )


def _fit_subspace_iteration(
    returns: DataFrame,
    symbol_stats: DataFrame,
    num_minutes: int,
    num_factors: int,
    num_vectors: int,
) -> DataFrame:
    """Compute the leading factors by subspace iteration.

    The covariance matrix is never built, and the basis vectors stay distributed in Spark.
    """
    symbol_stats = materialize(symbol_stats)
    random_init = (
        xxhash64("symbol", lit(index)) / 2.0**63 for index in range(num_vectors)
    )
    basis = symbol_stats.select("symbol", "mean", array(*random_init).alias("vector"))
    vector, image = (
        [col(name)[i] for i in range(num_vectors)] for name in ("vector", "image")
    )
    stale_bases = []
    for _ in range(_MAX_PASSES):
        basis = materialize(
            _with_covariance_product(basis, returns, num_minutes, num_vectors)
        )
        delete_materialized(*stale_bases)
        stale_bases = [basis]
        variances, rotation, residuals = _rayleigh_ritz(
            _gram_matrix(basis, [*vector, *image, lit(1.0)])
        )
        if residuals[:num_factors].max() <= _RESIDUAL_TOLERANCE * variances[0]:
            factor_structs = (
                struct(
                    lit(index + 1).alias("factor"),
                    lit(float(variances[index])).alias("factor_variance"),
                    linear_score(vector, rotation[:, index]).alias("loading"),
                )
                for index in range(num_factors)
            )
            return basis.select("symbol", inline(array(*factor_structs)))
        # Add a small multiple of the previous vectors to keep the basis linearly independent
        # when the covariance is rank-deficient.
        shift = 1e-6 * variances[0]
        update_weights = np.vstack([shift * rotation, rotation]) / (
            variances + residuals + shift
        )
        next_vector = (
            linear_score([*vector, *image], weights) for weights in update_weights.T
        )
        basis = basis.select("symbol", "mean", array(*next_vector).alias("vector"))
    raise RuntimeError(f"the return factors did not converge in {_MAX_PASSES} passes")


def _with_covariance_product(
    basis: DataFrame, returns: DataFrame, num_minutes: int, num_vectors: int
) -> DataFrame:
    """Add `image`, the covariance times `vector`, by aggregating per minute and then per symbol."""

    def weighted_sum(weight_col: str, array_col: str) -> Column:
        return array(
            *(F.sum(col(weight_col) * col(array_col)[i]) for i in range(num_vectors))
        )

    minute_keys = ["day", "minute"]
    mean_scores = basis.select(weighted_sum("mean", "vector")).first()[0]
    scores = (
        returns.join(basis, "symbol")
        .groupBy(*minute_keys)
        .agg(weighted_sum("value", "vector").alias("score"))
    )
    sums = (
        returns.join(scores, minute_keys)
        .groupBy("symbol")
        .agg(weighted_sum("value", "score").alias("sum"))
    )
    image = (
        col("sum")[i] / num_minutes - col("mean") * mean_scores[i]
        for i in range(num_vectors)
    )
    return basis.join(sums, "symbol").select(
        *basis.columns, array(*image).alias("image")
    )


def _gram_matrix(df: DataFrame, columns: list[Column]) -> np.ndarray:
    """Return the Gram matrix (pairwise inner products) of the columns."""
    gram_rows = (
        df.select(array(*columns).alias("values"))
        .select("values", posexplode("values").alias("row", "value"))
        .groupBy("row")
        .agg(
            array(
                *(F.sum(col("value") * col("values")[i]) for i in range(len(columns)))
            )
        )
    )
    return np.array([products for _, products in sorted(gram_rows.collect())])


def _rayleigh_ritz(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run a Rayleigh-Ritz step on the Gram matrix of [vectors, images, 1].

    Returns the eigenvalue estimates in descending order, the coefficients that combine the basis
    vectors into approximate eigenvectors, and the residual norm of each.
    """
    num_vectors = len(gram) // 2
    vectors = slice(0, num_vectors)
    images = slice(num_vectors, 2 * num_vectors)
    whitening = np.linalg.inv(np.linalg.cholesky(gram[vectors, vectors])).T
    variances, eigenvectors = np.linalg.eigh(
        whitening.T @ gram[vectors, images] @ whitening
    )
    variances = variances[::-1].clip(0)
    rotation = whitening @ eigenvectors[:, ::-1]
    rotation *= np.where(gram[-1, vectors] @ rotation < 0, -1, 1)
    squared_image_norms = np.diag(rotation.T @ gram[images, images] @ rotation)
    return variances, rotation, np.sqrt((squared_image_norms - variances**2).clip(0))
