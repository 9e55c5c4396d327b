"""Tests for strict JSON parsing. All documents are synthetic, and many are deliberately malformed."""

import json
import math
import re
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import to_dicts
from tests.market import timestamp_at, make_dataframe
from wickwork.functions import json_fields


def read(spark, documents, **fields) -> list[dict]:
    encoded = (text.encode() if isinstance(text, str) else text for text in documents)
    df = make_dataframe(spark, "number int, body binary", enumerate(encoded))
    return to_dicts(json_fields.with_fields(df, "body", fields).orderBy("number"))


def values(spark, field_factory, literals) -> dict:
    rows = read(
        spark, (f'{{"x": {text}, "y": 1}}' for text in literals), x=field_factory("x")
    )
    return {text: row["x"] for text, row in zip(literals, rows)}


def test_fields_require_single_valid_utf8_object(spark):
    valid = ['{"x": "a"}', ' {"x":"a"}\r\n', '{\n"x": "a",\n"y": [1, {"z": null}]\n}']
    invalid = [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            "text",
            '[{"x": "a"}]',
            '{"x": "a"',
            '{"x": "a",}',
        ),
        *(
            '{"x": "a"} more',
            '{"x": "a"}}',
            '{"x": "a"}{"x": "a"}',
            "{'x': 'a'}",
            '{x: "a"}',
        ),
        *('{"x": "a", "y": NaN}', '{"x": "a", "y": 01}', '{"x": "a", "y": {"z": 1}'),
        b'{"x": "a", "y": "\xff"}',
        '{"x": "a", "_end_of_document": true} more}',
    ]
    rows = read(spark, valid + invalid, x=json_fields.text("x"))
    expected = [(True, "a")] * len(valid) + [(False, None)] * len(invalid)
    assert [(row["is_object"], row["x"]) for row in rows] == expected


def test_empty_object_is_valid(spark):
    assert all(row["is_object"] for row in read(spark, ["{}", " { \n } "]))


def test_parses_numbers(spark):
    valid = {'"1.50"': 1.5, "1.5": 1.5, '"-3"': -3, "0": 0, '"1e2"': 100, "2E-1": 0.2}
    invalid = [
        '""',
        '"n/a"',
        '"NaN"',
        '"Infinity"',
        '" 1"',
        '"1d"',
        '"0x10"',
        '"1e999"',
    ]
    expected = valid | dict.fromkeys([*invalid, "1e999", "null", "true", "[1]", "{}"])
    assert values(spark, json_fields.number, list(expected)) == expected


def test_number_parsing_is_stricter_than_cast(spark):
    valid = {
        '"+1"': 1,
        '".5"': 0.5,
        '"5."': 5,
        f'"0.{"0" * 400}"': 0,
        f'"1{"0" * 308}"': 1e308,
    }
    invalid = ['"1 "', '"1\\n"', '"1f"', '"0x1p3"', '"-Infinity"', '"-"', '"."', '"1e"']
    expected = valid | dict.fromkeys([*invalid, f'"{"9" * 309}"'])
    assert values(spark, json_fields.number, list(expected)) == expected


def test_quoted_or_overflowing_count_does_not_affect_other_fields(spark):
    documents = [
        f'{{"d": {{"n": {n}, "p": "2"}}, "s": "a"}}' for n in ('"7"', 2**70, "[1]", 1.5)
    ]
    fields = {"n": json_fields.count("d.n"), "p": json_fields.number("d.p")}
    rows = read(spark, documents, **fields, s=json_fields.text("s"))
    assert [row["n"] for row in rows] == [7, None, None, None]
    assert {(row["p"], row["s"]) for row in rows} == {(2, "a")}


def test_parses_counts(spark):
    valid = {"7": 7, '"007"': 7, "0": 0, str(2**63 - 1): 2**63 - 1}
    expected = valid | dict.fromkeys(
        [str(2**63), "-1", '"+1"', "1.0", "1e3", '"1 "', "true"]
    )
    expected["-0"] = None
    assert values(spark, json_fields.count, list(expected)) == expected


def test_timestamps_after_2099_are_null(spark):
    literals = ["1709251200001", "0", "4102444799999", "4102444800000"]
    actual = values(spark, json_fields.time, literals)
    assert actual["1709251200001"] == timestamp_at(1)
    assert [ts and ts.year for ts in actual.values()] == [2024, 1970, 2099, None]


def test_text_accepts_only_json_strings(spark):
    strings = {
        json.dumps(text): text for text in ("", " a", "12", "true", "[1]", "{}", "青雾")
    }
    expected = strings | dict.fromkeys(["12", "1.5", "true", "[1]", "{}", "null"])
    assert values(spark, json_fields.text, list(expected)) == expected


def test_parses_boolean_flags(spark):
    expected = {"true": True, "false": False} | dict.fromkeys(
        ['"true"', "1", "null", '""']
    )
    assert values(spark, json_fields.flag, list(expected)) == expected


def test_invalid_list_element_does_not_affect_other_elements(spark):
    expected = {
        '[["1", 2], 3, []]': [["1", "2"], None, []],
        "[]": [],
        '"a"': None,
        "{}": None,
    }
    assert values(spark, json_fields.nested_list, list(expected)) == expected


def test_keys_are_case_sensitive(spark):
    fields = {"small": json_fields.number("d.b"), "capital": json_fields.number("d.B")}
    rows = read(
        spark,
        ['{"d": {"B": 2, "b": 1}}', '{"d": {"B": 2}}', '{"D": {"b": 1}}'],
        **fields,
    )
    assert [(row["small"], row["capital"]) for row in rows] == [
        (1, 2),
        (None, 2),
        (None, None),
    ]


def test_default_applies_only_to_missing_key(spark):
    field = json_fields.number("x").if_absent(lit(0.0))
    rows = read(spark, ['{"y": 1}', '{"x": null}', '{"x": "n/a"}', '{"x": 2}'], x=field)
    assert [row["x"] for row in rows] == [0, None, None, 2]


def test_json_text_round_trips_any_value(spark):
    literals = [
        '{"z": [1, 2.5], "a": null}',
        "null",
        '"12"',
        "12",
        '"青\\n"',
        "[]",
        "false",
    ]
    literals += [
        json.dumps('{"a": 1}'),
        '"{\\u0022a\\u0022: 1}"',
        '"{}"',
        '{"a": "\\""}',
    ]
    actual = values(spark, json_fields.json_text, literals)
    assert list(map(json.loads, actual.values())) == list(map(json.loads, literals))


def test_duplicate_key_does_not_affect_other_fields(spark):
    payload = '{"T": "7", "q": 1, "q": 2, "l": [[1], 2]}'
    document = f'{{"z": 1, "z": 2, "s": "1000", "d": {payload}, "n": null}}'
    fields = {
        "word": json_fields.text("s"),
        "count": json_fields.count("d.T"),
        "levels": json_fields.nested_list("d.l"),
        "quoted": json_fields.json_text("s"),
        "nothing": json_fields.json_text("n"),
        "present": json_fields.text("n").if_absent(lit("absent")),
    }
    (row,) = read(spark, [document], **fields)
    assert [row[name] for name in fields] == [
        "1000",
        7,
        [["1"], None],
        '"1000"',
        "null",
        None,
    ]


JSON_LITERALS = st.recursive(
    st.sampled_from(["12345678901234567.25", "1e400", "-0", "0.10", "true", "null"])
    | st.text('a:"\\{[,1\n青', max_size=4).map(json.dumps),
    lambda inner: st.builds("[{} ,{}]".format, inner, inner)
    | st.builds('{{"z":{}, "a:\\"" : {},"z": {}}}'.format, inner, inner, inner),
    max_leaves=6,
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(spellings=st.lists(JSON_LITERALS, min_size=40, max_size=40))
@example(spellings=[json.dumps('x\\"' * 50_000), str([[1.5]] * 20_000)])
def test_json_text_preserves_precision_and_duplicate_keys(spark, spellings):
    lossless_decoder = json.JSONDecoder(
        parse_float=Decimal, parse_int=Decimal, object_pairs_hook=tuple
    )
    for literal, actual in values(spark, json_fields.json_text, spellings).items():
        assert repr(lossless_decoder.decode(actual)) == repr(
            lossless_decoder.decode(literal)
        )


SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**70), 2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text('0123456789.-+eE xtrue"{[}青', max_size=5),
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=2) | st.dictionaries(st.just("t"), inner),
)
MEMBERS = st.dictionaries(st.sampled_from(["t", "n", "N", "f"]), VALUES)
DOCUMENTS = st.builds(
    lambda prefix, payload, end, suffix: prefix
    + json.dumps({"d": payload}, ensure_ascii=False)[1:end]
    + suffix,
    st.sampled_from(["{", '{"z": 1e400, "z": 12345678901234567.25, ']),
    MEMBERS | VALUES,
    st.sampled_from([None] * 6 + [-1, -2]),
    st.sampled_from([""] * 6 + [" ", "}", ",1"]),
)


def read_in_python(text: str) -> tuple:
    try:
        payload = json.loads(text)["d"]
    except ValueError:
        return False, None, None, None
    string, number, flag = map(
        (payload if isinstance(payload, dict) else {}).get, "tnf"
    )
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(number))
    return (
        True,
        string if isinstance(string, str) else None,
        float(number) if is_decimal and math.isfinite(float(number)) else None,
        flag if isinstance(flag, bool) else None,
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(documents=st.lists(DOCUMENTS, min_size=40, max_size=40))
def test_parsing_matches_python_reference_on_random_documents(spark, documents):
    fields = {
        "word": json_fields.text("d.t"),
        "amount": json_fields.number("d.n"),
        "flag": json_fields.flag("d.f"),
    }
    rows = read(spark, documents, **fields)
    actual = [tuple(row[name] for name in ("is_object", *fields)) for row in rows]
    assert actual == list(map(read_in_python, documents))


def shape_in_python(text: str):
    def infer_shape(value):
        if isinstance(value, dict):
            return {key: infer_shape(member) for key, member in value.items()}
        if isinstance(value, list):
            return list(map(infer_shape, value))
        return value.split("@")[1:] + [str] if isinstance(value, str) else type(value)

    try:
        return infer_shape(json.loads(text))
    except ValueError:
        return "broken"


def collect_skeletons(spark, documents) -> list[str | None]:
    encoded = (text.encode() if isinstance(text, str) else text for text in documents)
    df = make_dataframe(spark, "number int, body binary", enumerate(encoded)).orderBy(
        "number"
    )
    return [row[0] for row in df.select(json_fields.skeleton("body")).collect()]


def test_messages_with_same_structure_have_same_skeleton(spark):
    first = '{"s": "ab1@kline_1m", "d": {"p12": "0.25", "T": 1709251200000}}'
    second = '{"s": "xyz@kline_1m", "d": {"p12": "-17", "T": 18}}'
    expected = '{"s": "@kline_1m", "d": {"p12": "", "T": 1}}'
    actual = collect_skeletons(spark, [first, second, b'{"s": "\xff"}', None])
    assert actual == [expected, expected, None, None]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(documents=st.lists(DOCUMENTS, min_size=40, max_size=40))
@example(
    documents=[
        '{"a:12,": "\\"12", "b" \n: 1e400}',
        '{"a": 012}',
        '{"a": "\\u0041\\\\"}',
    ]
)
@example(
    documents=['{"a": "\\u12"}', '{"a": "12', json.dumps({"long": 'x\\"' * 50_000})]
)
@example(
    documents=[
        '{": 12,": 1, "s": "a@b\\"c"}',
        '{"x:"abc", "y": 1}',
        '{"a\\": 12": 1.5e3}',
    ]
)
def test_skeleton_preserves_keys_types_and_syntax_errors(spark, documents):
    actual = map(shape_in_python, collect_skeletons(spark, documents))
    assert list(actual) == list(map(shape_in_python, documents))
