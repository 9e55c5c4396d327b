"""Convert raw documents to training sequences: `python corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage consumes the previous stage's output. All but the last return the `documents` schema,
with `n_chars` updated where the text changed, and drop any extra columns. Nulls pass through, texts
are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, size, when

from wickwork.llm.contamination import find_leaks
from wickwork.llm.frames import settle
from wickwork.llm.jaccard import jaccard_join
from wickwork.llm.packing import pack
from wickwork.llm.pii import find_personal_data
from wickwork.llm.quality import evaluate_quality
from wickwork.llm.tables import DOCUMENT_COLUMNS, read_documents, read_table
from wickwork.llm.tokens import tokenize_documents
from wickwork.session import create_session
from wickwork.sinks.folders import delete_materialized


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules.

    Null and empty texts are rejected. Duplicate rows are all kept or all dropped.
    """
    return _with_text(evaluate_quality(docs).filter("kept"), col("clean_text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per connected component at 5-gram Jaccard similarity >= 0.8.

    Duplicate rows are reduced to one. Texts with no words and rows with a null ID belong to no
    component and are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    canonical_docs = jaccard_join(docs).groups.filter("doc_id = component_id")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    deduplicated = (
        docs.join(canonical_docs, "doc_id", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated.drop("copy").unionByName(docs.filter(col("doc_id").isNull()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a `benchmark` item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    docs_with_leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs_with_leaks.filter(size("leaks") == 0).select(*DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type label. All rows are kept, and null text stays null."""
    return _with_text(find_personal_data(docs), col("redacted_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token pieces with their `ids` and positions in 2048-token sequences.

    A null or empty text produces only the end-of-text token.
    """
    return pack(tokenize_documents(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each intermediate result is materialized as Parquet and deleted once the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir))
        delete_materialized(*previous_outputs)
        previous_outputs = [docs]
    return STAGES[-1][1](spark, docs, sf_dir)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    n_chars = when(text != col("text"), length(text)).otherwise(col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
