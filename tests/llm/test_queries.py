"""Test queries on stored tables against SQL, reference implementations or held-out labels."""

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.test_pii import reference_spans
from wickwork.llm import queries
from wickwork.llm.tables import read_table
from wickwork.llm.tokens import TOKENIZER_FILE


@pytest.fixture
def joined(spark, data_dir):
    """Return a function that joins a query's result to a stored table on `doc_id`."""

    def join_with_table(query, table_name: str):
        return query(spark, data_dir).join(
            read_table(spark, data_dir, table_name), "doc_id"
        )

    return join_with_table


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, "quality_measures"),
        (queries.repeated_passages, "repeated_passages"),
        (queries.similar_documents, "similar_documents"),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.load_sql(statement)).to_arrow_table()
    actual = query(spark, data_dir).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_line_rules_agree_with_quality_labels(joined):
    rows = (
        joined(queries.quality_verdicts, "labels")
        .filter("not base_failed")
        .dropna()
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in rows]) > 0.99


def test_personal_data_includes_pattern_spans_and_secrets(joined):
    for row in joined(queries.personal_data, "documents").fillna("").collect():
        expected = reference_spans(row.text)
        serialized, counts = ",".join("%s:%d:%d" % span for span in expected), Counter(
            s[0] for s in expected
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.spans.startswith(serialized)
        assert row.spans.count("secret") == len(
            re.findall('"[0-9a-fA-F]{40}"', row.text)
        )
        assert not row.spans or re.search("[0-9]", row.text)


def test_packing_preserves_token_ids_and_is_near_optimal(joined):
    encode = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    ).encode
    rows = joined(queries.packed_pieces, "documents").fillna("").collect()
    for row in rows:
        ids = [*encode(row.text, add_special_tokens=False).ids, 0][
            row.start : row.start + 2048
        ]
        assert (row.length, row.ids_crc32) == (
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
    min_sequences = sum(row.length for row in rows) / 2048
    assert len({row.sequence_id for row in rows}) <= 1.002 * min_sequences + 1


def test_exact_leaks_match_documents_containing_benchmark_items(
    spark, data_dir, joined
):
    items = [
        row.text.casefold()
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    rows = joined(queries.benchmark_leaks, "documents").fillna("").collect()
    contains_item = [any(item in row.text.casefold() for item in items) for row in rows]
    assert (
        any(contains_item)
        and [row.least_distance == 0 for row in rows] == contains_item
    )


def test_detects_all_license_notices(joined):
    rows = joined(queries.stated_licenses, "documents").fillna("").collect()
    notice_pattern = re.compile("(?i)(licensed|released) under|all rights reserved")
    has_notice = [bool(notice_pattern.search(row.text)) for row in rows]
    assert any(has_notice) and [bool(row.licenses) for row in rows] == has_notice


def test_identifies_language_of_held_out_documents(joined):
    rows = (
        joined(queries.predicted_languages, "documents")
        .filter("held_out")
        .dropna()
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.99
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows)


def test_toxicity_f1_exceeds_threshold_on_held_out_documents(joined):
    rows = joined(queries.toxicity_scores, "labels").filter(col("held_out")).collect()
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )
