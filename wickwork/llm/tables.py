"""Readers for the corpus tables at `<data_dir>/<name>.parquet`, a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.tables import repartition_if_small, get_table_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = tuple(column.split()[0] for column in DOCUMENT_SCHEMA.split(","))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    documents = read_table(spark, data_dir, "documents")
    return repartition_if_small(
        documents, get_table_path(data_dir, "documents"), by=["doc_id"]
    )
