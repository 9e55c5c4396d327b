"""Queries that run the text operators on stored tables, with reference SQL where possible."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_remove,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wickwork.llm import (
    contamination,
    jaccard,
    language,
    licenses,
    packing,
    pii,
    quality,
    substrings,
    tokens,
    toxicity,
)
from wickwork.llm.pii.patterns import BASE_KINDS, Span
from wickwork.llm.tables import read_documents, read_table

TOXICITY_THRESHOLD = 0.3


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and `kept` flag."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_chars",
        *(f"n_{rule}_lines" for rule in quality.LINE_RULES),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    chunks = tokens.tokenize_documents(read_documents(spark, data_dir))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication counts and a digest of the remaining words per document."""
    normalized_text = trim(regexp_replace("kept_text", r"[\x09-\x0D]\s*| \s+", " "))
    return substrings.remove_duplicate_substrings(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        size("removed").alias("n_intervals"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, linking pairs with 4-gram Jaccard similarity >= 0.85."""
    docs = read_documents(spark, data_dir)
    return jaccard.jaccard_join(docs, shingle_words=4, threshold=0.85).groups


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        fields = Span._fields
        parts = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(parts, ",")

    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full and partial benchmark matches and their minimum distance."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return contamination.find_leaks(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        size(array_remove("leaks.whole", False)).alias("n_whole_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.distance").alias("least_distance"),
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the sentences that matched."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_family",
        array_join("license_sentences", ",").alias("license_sentences"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% held-out split from training."""
    docs = read_documents(spark, data_dir)
    identifier = language.fit_identifier(docs.filter(~_is_held_out()))
    return identifier.identify(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, without using the 25% held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    serialized_neighbours = transform(
        "neighbours",
        lambda neighbour: concat_ws(
            ":",
            neighbour["doc_id"],
            neighbour["toxic"],
            F.round(neighbour["cosine"], 3),
        ),
    )
    return toxicity.score_toxicity(
        read_documents(spark, data_dir), train_labels
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("stems", ",").alias("stems"),
        array_join(serialized_neighbours, ",").alias("neighbours"),
    )


def load_sql(name: str) -> str:
    """Load a DuckDB query from this package. The SQL is written for clarity, not for scale."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
