"""Synthetic documents and helpers for testing the text operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "nul\x00byte and no\u00a0break\u2028spaces\u0085here\x1c",
    "😀 𝒳 e\u0301 İstanbul ΟΔΟΣ Straße 東京タワー",
    "x" * 50_000,
    "12345 !!! ???",
]


def prose(seed: int, words: int, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words)
    )
    return (
        " ".join(
            word + "." * (i % 12 == 11) for i, word in enumerate(random_words)
        ).rstrip(".")
        + "."
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply `n_edits` random word insertions, deletions or substitutions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + n_deleted] = [f"edit{seed}x{edit}"] * n_inserted
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` tuples, coalesced to three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `odd.name` and the given columns, where missing, with the literal value "mine"."""
    missing_columns = {*columns, "odd.name"} - set(df.columns)
    return df.withColumns({name: lit("mine") for name in sorted(missing_columns)})


def collect_sorted(df: DataFrame) -> list[Row]:
    """Collect all rows sorted by `doc_id`, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
