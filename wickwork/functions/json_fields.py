"""Extract typed fields from untrusted JSON text, with one parse per row.

Fields are extracted only if the document is a single, complete JSON object in UTF-8. A missing or
wrongly typed field is null and does not affect the others. Keys are case-sensitive.

`from_json` does the main parse. The few things it loses (5 versus "5", null versus missing, the
original number format) are recovered by a fallback parse, evaluated only for ambiguous rows. The
fallback first tags each scalar: the string "abc" becomes ":abc", and any other scalar, such as
1.50 or null, becomes the string "1.50:" or "null:". Both parses keep a duplicate key's last value.
Expressions are built as SQL strings, which is much faster than hundreds of `Column` calls.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from secrets import token_hex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    is_valid_utf8,
    lit,
    regexp_replace,
    struct,
    when,
)

YEAR_2100_MS = 4_102_444_800_000

_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TAGGED_DIGITS = r"(?<=\A:)\d++\z|\A\d++(?=:\z)"
_MAX_FINITE_DIGITS = 308
# Matches what from_json returns for non-string JSON values when the schema asks for a string.
_NON_STRING_PATTERN = r'\A(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*+|"-?Infinity")\z)'
# Match a simple string value (not a key) up to any @, and a key's integer value, respectively.
_PLAIN_TEXT = r'"(?<!\\")[\w.+-]++(?=[\w@]*+"[,\]}])'
_INTEGER = r'"(?<=\w"): ?[1-9]\d*+'
_WHITESPACE = " \t\r\n"
# Used to skip the tokens between two scalars: keys, brackets, commas and whitespace.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_TO_NEXT_SCALAR = rf'\G((?:"{_STRING_CONTENT}"\s*+:|[\s{{}}\[\],])*+)'
_SCALAR = rf'{_TO_NEXT_SCALAR}(?:"({_STRING_CONTENT})"|([^\s{{}}\[\],"]++))'
_TAGGED_SCALAR = rf'{_TO_NEXT_SCALAR}(?:("):({_STRING_CONTENT}")|"([^":]++):")'
# Matches numbers that from_json would reformat. Can give false positives inside strings.
_LOSSY_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# Randomised so that input documents cannot spoof the sentinel.
_END_SENTINEL = f"_end_of_document_{token_hex(6)}"
_CORRUPT_RECORD_COLUMN = "_unparsed_document"
_IS_CORRUPT_RECORD = f"_parsed.{_CORRUPT_RECORD_COLUMN} IS NOT NULL"
_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"""


class Field(NamedTuple):
    """A JSON field's dotted path, its type in the parse schema, and the SQL that extracts it."""

    path: str
    parsed_as: str
    reading: str
    default: Column | None = None

    def if_absent(self, default: Column) -> "Field":
        """Return a copy with a default for a missing key. An explicit null stays null."""
        return self._replace(default=default)


def text(path: str) -> Field:
    """Extract a JSON string unchanged."""
    value = _parsed_field_sql(path)
    # Fast path: most strings start with a letter, and range checks are cheaper than the regex.
    extract_sql = f"""CASE
        WHEN {value} IS NULL OR {_starts_in_range_sql(value, "A", "Z")} THEN {value}
        WHEN {_starts_in_range_sql(value, "a", "z")} AND {value} NOT IN ('true', 'false') THEN {value}
        WHEN {value} NOT RLIKE r'{_NON_STRING_PATTERN}' THEN {value}
        ELSE {_strict_string_sql(path)} END"""
    return Field(path, "string", extract_sql)


def number(path: str) -> Field:
    """Extract a finite decimal from a JSON string or number as a double."""
    return Field(path, "string", _number_sql(_parsed_field_sql(path)))


def count(path: str, most: int = 2**63 - 1) -> Field:
    """Extract an integer in the range [0, `most`] from a digits-only JSON string or number."""
    value = _parsed_field_sql(path)
    fallback = f"try_cast(regexp_substr({_tagged_field_sql(path)}, r'{_TAGGED_DIGITS}') AS bigint)"
    extract_sql = f"""CASE
        WHEN {value} > 0 AND {value} <= {most} THEN {value}
        WHEN ({value} <=> 0 OR {_IS_CORRUPT_RECORD}) AND {fallback} <= {most} THEN {fallback} END"""
    return Field(path, "bigint", extract_sql)


def time(path: str) -> Field:
    """Extract epoch milliseconds as a timestamp, which must be before the year 2100."""
    millis_field = count(path, YEAR_2100_MS - 1)
    return millis_field._replace(reading=f"timestamp_millis({millis_field.reading})")


def flag(path: str) -> Field:
    """Extract a JSON boolean."""
    return Field(path, "boolean", _parsed_field_sql(path))


def nested_list(path: str) -> Field:
    """Extract an array of arrays with items as strings. Non-array entries become null."""
    data_type = "array<array<string>>"
    items = f"transform({_tagged_array_sql('entry')}, item -> {_strip_tag_sql('item')})"
    entries = (
        f"transform({_tagged_array_sql(_tagged_field_sql(path))}, entry -> {items})"
    )
    extract_sql = f"coalesce({_parsed_field_sql(path)}, if({_IS_CORRUPT_RECORD}, {entries}, NULL))"
    return Field(path, data_type, extract_sql)


def map_field(path: str) -> Field:
    """Extract a JSON object as a map with string values."""
    return Field(path, "map<string,string>", _parsed_field_sql(path))


def json_text(path: str) -> Field:
    """Extract any value as JSON text, preserving keys and digits. Null only for a missing key."""
    value = _parsed_field_sql(path)
    # A JSON string can contain a double quote only if the document has a backslash, chr(92).
    is_container = f"""contains({value}, '"') AND NOT contains(_body, chr(92))"""
    wrapped = "if(left(one, 1) IN ('{', '['), '[' || one || ']', to_json(array(one)))"
    untagged = f"regexp_replace({wrapped}, r'{_TAGGED_SCALAR}', '$1$2$3$4')"
    unwrapped = f"regexp_extract({untagged}, '(?s).(.*).')"
    extract_sql = f"""CASE
        WHEN {is_container} AND _body NOT RLIKE r'{_LOSSY_NUMBER}' THEN {value}
        ELSE transform(array({_tagged_field_sql(path)}), one -> if(one IS NULL, NULL, {unwrapped}))[0] END"""
    return Field(path, "string", extract_sql)


def with_fields(df: DataFrame, json_col: str, fields: Mapping[str, Field]) -> DataFrame:
    """Add `is_object` and one column per field, parsed from the string or binary `json_col`."""
    field_columns = (_read_field(field).alias(name) for name, field in fields.items())
    fields_struct = struct(lit(1).alias("is_object"), *field_columns)
    return (
        df.selectExpr("*", f"cast({json_col} AS string) AS _body")
        .selectExpr("*", f"{_parse_json_sql(fields)} AS _parsed")
        .select("*", when(expr(_is_valid_object_sql()), fields_struct).alias("_values"))
        # The generator blocks predicate pushdown, which would duplicate the parse in every filter.
        .selectExpr("* EXCEPT (_body, _parsed, _values)", "inline(array(_values))")
        .withColumn("is_object", expr("is_object IS NOT NULL"))
    )


def tagged_value(json_col: str, path: str) -> Column:
    """Return the tagged value at `path`, or SQL null if missing. Reparses, so use on few rows."""
    return expr(_tagged_field_sql(path, f"cast({json_col} AS string)"))


def tagged_members(value: Column) -> Column:
    """Parse a tagged object into a map of tagged values. Return null for non-objects."""
    return when(value.startswith("{"), from_json(value, "map<string,string>"))


def skeleton(json_col: str) -> Column:
    """Normalise a document's values so that documents with the same structure compare equal.

    Preserves keys, JSON types, syntax errors and each string's suffix from its first @.
    """
    body = col(json_col).cast("string")
    normalised = regexp_replace(
        regexp_replace(body, _PLAIN_TEXT, '"'), _INTEGER, '": 1'
    )
    return when(is_valid_utf8(body), normalised)


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: string, null, object, array, boolean or number."""
    return (
        when(value.startswith(":"), "string")
        .when(value == "null:", "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true:", "false:"), "boolean")
        .when(value.isNotNull(), "number")
    )


def to_number(string_expr: str) -> Column:
    """Cast a SQL string expression to a double, or null if it is not a finite decimal."""
    return expr(_number_sql(string_expr))


def _read_field(field: Field) -> Column:
    value = expr(field.reading)
    if field.default is None:
        return value
    return coalesce(
        value, when(expr(f"{_tagged_field_sql(field.path)} IS NULL"), field.default)
    )


def _number_sql(string_expr: str) -> str:
    # A plain cast accepts "1 ", "1d" and "0x1p3", but rejects them once an exponent is appended.
    # This fast path validates typical numbers at a fraction of the cost of the regex.
    is_short = f"octet_length({string_expr}) <= {_MAX_FINITE_DIGITS}"
    use_fast_path = f"{_starts_in_range_sql(string_expr, '-', '9')} AND {is_short}"
    value = f"try_cast({string_expr} AS double)"
    return f"""coalesce(
        if({use_fast_path}, try_cast({string_expr} || 'e0' AS double), NULL),
        if({string_expr} RLIKE r'{_DECIMAL}' AND abs({value}) < double('inf'), {value}, NULL))"""


def _starts_in_range_sql(string_expr: str, first: str, last: str) -> str:
    """Build a predicate for strings starting with a character from `first` to `last` inclusive."""
    return f"({string_expr} >= '{first}' AND {string_expr} < '{chr(ord(last) + 1)}')"


def _parsed_field_sql(path: str) -> str:
    return ".".join(["_parsed", *(f"`{_column_name(key)}`" for key in path.split("."))])


def _tagged_field_sql(path: str, document: str = "_body") -> str:
    keys = path.split(".")
    schema = reduce(
        lambda inner_type, key: f"struct<`{key}`:{inner_type}>",
        reversed(keys),
        "string",
    )
    tagged = f"""regexp_replace({document}, r'{_SCALAR}', '$1"$3:$2"')"""
    return ".".join([f"from_json({tagged}, '{schema}')", *(f"`{key}`" for key in keys)])


def _tagged_array_sql(value: str) -> str:
    return f"from_json({value}, 'array<string>')"


def _strip_tag_sql(value: str) -> str:
    return f"if(startswith({value}, ':'), substr({value}, 2), trim(TRAILING ':' FROM {value}))"


def _strict_string_sql(path: str) -> str:
    """Build SQL that returns the value at `path` if it is a JSON string, and null otherwise."""
    return f"substr(regexp_substr({_tagged_field_sql(path)}, '(?s)^:.*'), 2)"


def _parse_json_sql(fields: Mapping[str, Field]) -> str:
    schema_tree: dict = {_END_SENTINEL: "boolean", _CORRUPT_RECORD_COLUMN: "string"}
    for field in fields.values():
        *parents, leaf = field.path.split(".")
        reduce(lambda node, key: node.setdefault(key, {}), parents, schema_tree)[
            leaf
        ] = field.parsed_as
    trimmed = f"trim(TRAILING '{_WHITESPACE}' FROM _body)"
    with_sentinel = (
        f"coalesce({_add_end_sentinel_sql('_body')}, {_add_end_sentinel_sql(trimmed)})"
    )
    parsed = f"from_json({with_sentinel}, '{_struct_type(schema_tree, str)}', {_STRICT_JSON_OPTIONS})"
    return f"cast({parsed} AS {_struct_type(schema_tree, _column_name)})"


def _add_end_sentinel_sql(document: str) -> str:
    """Insert a sentinel key before the final brace to detect trailing content. The parser stops
    after the first value, so it sees the sentinel only if that value spans the whole document.
    """
    unclosed = f"cast(substr(cast({document} AS binary), 1, octet_length({document}) - 1) AS string)"
    return f"""if(endswith({document}, '}}'), {unclosed} || ',"{_END_SENTINEL}":true}}', NULL)"""


def _is_valid_object_sql() -> str:
    # A corrupt record may just be a type mismatch; reparse with no fields to check only the syntax.
    has_valid_syntax = f"from_json(_body, '{_CORRUPT_RECORD_COLUMN} string', {_STRICT_JSON_OPTIONS}).{_CORRUPT_RECORD_COLUMN} IS NULL"
    return f"""CASE
        WHEN _parsed.{_END_SENTINEL}
        THEN is_valid_utf8(_body) AND (NOT {_IS_CORRUPT_RECORD} OR {has_valid_syntax})
        ELSE translate(_body, '{_WHITESPACE}', '') = '{{}}' END"""


def _struct_type(schema_tree: dict, to_field_name: Callable[[str], str]) -> str:
    columns = (
        f"`{to_field_name(key)}`:{_struct_type(node, to_field_name) if isinstance(node, dict) else node}"
        for key, node in schema_tree.items()
    )
    return f"struct<{','.join(columns)}>"


def _column_name(key: str) -> str:
    """Escape uppercase letters so b and B stay distinct in Spark's case-insensitive resolution."""
    return "".join(f"^{char}" if char.isupper() else char for char in key)
