"""URL filtering with a few host and path rules, falling back to a block list of any size.

The list is summarised in a blocked Bloom filter, in which a URL's eight bits share one cache
line. The filter is broadcast and rules out most pages without a shuffle. Only candidate matches
are shuffled, for an exact hash join with the list.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from wickwork.llm.frames import let, settle, with_fields
from wickwork.operators.skew import skew_aware_join

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = (
    "fbclid",
    "gclid",
    "mc_cid",
    "mc_eid",
    "msclkid",
    "ref",
    "utm_[a-z]+",
)

_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS
_BYTES_PER_URL = 2
_RESULT_COLUMNS = ("canonical_url", "listed", "host", "path", "rule", "verdict")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    max_filter_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Assign each page (`page_id`, `url`) a `verdict` of allow or block.

    The longest `rule` matching the page's `host` and `path` applies, and block rules win ties.
    If no rule matches, a page is blocked if it is `listed`: its `canonical_url` matches that of a
    `url` in the block list. A list that exceeds `max_filter_bytes`, at two bytes per URL, sends
    more pages to the exact join but does not change the result.

    A null or empty URL has an empty host and path, is never listed and is allowed. With no rules
    and an empty list, all URLs are allowed. URLs are never truncated. Duplicate pages get identical
    results, and list entries are deduplicated. Empty input returns no rows. Other columns pass
    through, including nulls, unless their names collide with an output column.
    """
    flagged = _flag_blocklisted(
        pages.drop(*_RESULT_COLUMNS), block_list, max_filter_bytes
    )
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    verdict = coalesce(rule["verdict"], when(col("listed"), "block").otherwise("allow"))
    return flagged.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    ).withColumns({"rule": rule["name"], "verdict": verdict})


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is null or blank.

    Strips the scheme, user info, default port, leading `www.` or `m.`, fragment, tracking
    parameters, index file and trailing slash. Lowercases the host and sorts the query parameters.
    Percent-encoding and `..` segments are normalised per RFC 3986, so that neither can be used to
    bypass the block list.
    """
    pattern = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    host, path, query = (
        regexp_extract(rtrim(url), pattern, group) for group in (1, 2, 3)
    )
    host, path, query = (
        let(part, _normalize_percent_encoding) for part in (host, path, query)
    )
    path = let(path, _resolve_parent_segments)
    host = regexp_replace(
        lower(host), r"^(?:www|m)\.(?=.*\..)|\.?(?::(?:80|443)?)?$", ""
    )
    path = regexp_replace(path, r"/\.?(?=/)|/(?:index\.(?:html?|php))?$", "")
    ignore_pattern = f"^(?:(?:{'|'.join(TRACKING_PARAMETERS)})(?:=|$)|$)"
    params = sort_array(
        F.filter(split(query, "&"), lambda param: ~param.rlike(ignore_pattern))
    )
    query = nullif(array_join(params, "&"), lit(""))
    return when(url.rlike(r"\S"), concat_ws("?", concat(host, path), query))


class BlockedBloomFilter:
    """Bloom filter stored as a table of 512-bit blocks. A string sets one bit per 64-bit word."""

    def __init__(self, rows: DataFrame, column: str, max_bytes: int):
        size_bytes = min(rows.count() * _BYTES_PER_URL, max_bytes)
        self._block_count = max(size_bytes // _BLOCK_BYTES, 1)
        words = (bit_or(mask) for mask in self._bits(column))
        self._blocks = settle(
            rows.groupBy(self._block(column).alias("_block")).agg(
                array(*words).alias("_words")
            )
        )

    def probe(self, rows: DataFrame, column: str) -> DataFrame:
        """Add a `possible` column that is true for all members and for a few false positives."""
        masks = enumerate(self._bits(column))
        bit_checks = (col("_words")[word].bitwiseAND(mask) != 0 for word, mask in masks)
        might_contain = col(column).isNotNull() & coalesce(
            reduce(and_, bit_checks), lit(False)
        )
        join_condition = self._block(column) == col("_block")
        joined = rows.join(broadcast(self._blocks), join_condition, "left")
        return joined.withColumn("possible", might_contain).drop("_block", "_words")

    def _block(self, column: str) -> Column:
        return pmod(xxhash64(column), lit(self._block_count))

    @staticmethod
    def _bits(column: str) -> list[Column]:
        bit_hash = xxhash64(lit("bits"), column)
        one = lit(1).cast("long")
        offsets = (
            shiftright(bit_hash, 6 * word).bitwiseAND(63)
            for word in range(_BLOCK_WORDS)
        )
        return [
            call_function("shiftleft", one, offset.cast("int")) for offset in offsets
        ]


def _normalize_percent_encoding(part: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(token: Column) -> Column:
        char = F.char(conv(substring(token, 2, 2), 16, 10).cast("int"))
        escape = when(char.rlike("[A-Za-z0-9._~-]"), char).otherwise(
            upper(token.substr(1, 3))
        )
        normalized = concat(escape, substr(token, lit(4)))
        return when(token.rlike(r"^%\p{XDigit}{2}"), normalized).otherwise(token)

    tokens = transform(split(part, "(?=%)"), normalize_escape)
    return when(part.contains("%"), array_join(tokens, "")).otherwise(part)


def _resolve_parent_segments(path: Column) -> Column:
    """Remove each `..` and the segment before it, scanning the path from right to left."""

    def make_state(to_skip: Column, suffix: Column) -> Column:
        return struct(to_skip.alias("to_skip"), suffix.alias("rest"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        to_skip, suffix = acc["to_skip"], acc["rest"]
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", make_state(to_skip + 1, suffix))
            .when(to_skip > 0, make_state(to_skip - 1, suffix))
            .otherwise(make_state(to_skip, concat(lit("/"), segment, suffix)))
        )

    resolved = aggregate(
        reverse(split(path, "/")), make_state(lit(0), lit("")), merge_segment
    )
    return when(path.contains("/.."), resolved["rest"]).otherwise(path)


def _flag_blocklisted(
    pages: DataFrame, block_list: DataFrame, max_filter_bytes: int
) -> DataFrame:
    canonical = canonical_url(col("url")).alias("canonical_url")
    blocked_urls = settle(block_list.select(canonical).distinct().dropna())
    rows = pages.select("page_id", "url", struct("*").alias("page"))
    rows = with_fields(rows, struct(canonical)).drop("url")
    bloom = BlockedBloomFilter(blocked_urls, "canonical_url", max_filter_bytes)
    probed = bloom.probe(rows, "canonical_url")

    candidates = probed.filter("possible")
    url_counts = candidates.groupBy("canonical_url").agg(count("*").alias("pages"))
    confirmed = settle(
        blocked_urls.join(url_counts.hint("shuffle_hash"), "canonical_url")
    )
    return (
        skew_aware_join(
            candidates, confirmed, "canonical_url", weight="pages", identity="page_id"
        )
        .unionByName(probed.filter("not possible"), allowMissingColumns=True)
        .select("page.*", "canonical_url", col("pages").isNotNull().alias("listed"))
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    by_precedence = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    )
    result_type = "struct<name:string,verdict:string>"
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(result_type),
        )
        for rule in by_precedence
    )
    return coalesce(*matches, lit(None).cast(result_type))
