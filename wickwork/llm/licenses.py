"""Licence detection with sentence-matching rules (based on German, Manabe and Inoue, 2010).

Licence-related sentences are normalised and mapped to identifiers, then ordered rules are matched
against the identifier sequence. All steps are row-level Spark SQL expressions, so no shuffle or
Python worker is needed.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from wickwork.llm.frames import let, with_fields
from wickwork.llm.license_rules import (
    DENIAL,
    FAMILIES,
    FIXED_SENTENCES,
    GRANT,
    LEGAL_STEMS,
    NAMED_LICENSES,
    PATTERN_WORDS,
    RULES,
    LicenseRule,
)

UNKNOWN = "unknown"

# Notices are often wrapped inside comments, so a newline only ends a sentence if the next line is
# blank apart from comment markers, or starts like a header field.
_SENTENCE_BREAK = (
    r"(?<!\bv)(?<!\bver)[.!?]\s|(?<!licen[sc]e)(?<!identifier):\s|"
    r"\n[ \t\r#*/;%-]*+(?=\n|copyright (?:\(c\)|©|\d)|spdx-|licen[sc]e:|all rights)|"
    r"(?<=rights reserved)\s"
)
_VERSION = r"(?: ?v| )(?:(?!or |and )[a-z]+ ){0,10}?v?(\d(?:\.\d)?)\b"
_OR_LATER = r"or (?:at your option )?(?:any )?later|\d\+"
# The longest known licence has about 130 legal sentences. A body never spans another licence.
_BODY = f"(?:<(?:{UNKNOWN}|dedication|under_[^>]+)>){{0,400}}?"
_RULE_PART = re.compile(r"[a-z][\w.-]*|\.\.\.|[( ]")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the `licenses` that each `text` states, sorted, as names like `GPL-3.0-or-later`.

    `license_sentences` has the identifiers of its legal sentences in order, `unknown` for those
    that no pattern knows. `license_family` is the most restrictive family among the licences;
    without one it is `unknown` if parts of a licence text were found, else `none`. A licence that
    is merely mentioned or is denied does not count, nor do clauses in the wrong order.

    Each row is scanned alone and to its end, so repeated rows get equal results and an empty table
    gives none. A null or empty text has no licence. Of rules that match the same sentences, the
    first wins. Other columns pass through, null or not, unless they are named like a result.
    """
    identifiers = let(lower("text"), _extract_sentence_ids)
    return with_fields(docs, let(identifiers, _apply_rules))


def _extract_sentence_ids(lowered: Column) -> Column:
    def to_identifiers(sentence: Column) -> Column:
        fallback = when(_has_legal_stem(sentence), array(lit(UNKNOWN))).otherwise(
            array()
        )
        return coalesce(
            let(_normalise_sentence(sentence), _classify_sentence), fallback
        )

    sentences = F.filter(split(lowered, _SENTENCE_BREAK), _may_count)
    identifiers = flatten(transform(sentences, to_identifiers))
    return when(_may_count(lowered), identifiers).otherwise(array())


def _may_count(lowered: Column) -> Column:
    """Cheaply prefilter for text that could produce an identifier, with no false negatives."""
    return reduce(or_, map(lowered.contains, PATTERN_WORDS), _has_legal_stem(lowered))


def _has_legal_stem(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, LEGAL_STEMS))


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a sentence to single-spaced words and version numbers, using the spelling "license"."""
    stripped = regexp_replace(sentence, r"(?<!\d)[.+]|\.(?!\d)", " ")
    collapsed = trim(regexp_replace(stripped, r"[^\p{L}\d.+]+", " "))
    return replace(collapsed, lit("licenc"), lit("licens"))


def _classify_sentence(sentence: Column) -> Column:
    """Return an array of the sentence's identifier, or one per licence granted; null if none."""
    fixed_matches = (
        when(sentence.rlike(pattern), array(lit(name)))
        for name, pattern in FIXED_SENTENCES.items()
    )
    grant_clause = regexp_extract(sentence, f"(?:{GRANT})( .*)", 1)
    choices = split(
        grant_clause, r" (?:or|and)(?! (?:at your option )?(?:any )?later)\b"
    )
    grant_ids = let(
        array_compact(transform(choices, _match_named_license)),
        lambda names: when((size(names) > 0) & ~sentence.rlike(DENIAL), names),
    )
    return coalesce(*fixed_matches, grant_ids)


def _match_named_license(choice: Column) -> Column:
    """Return `under_<licence>[:<version>]` if a licence is named near the start of the phrase."""

    def match_license(name: str, aliases: str) -> Column:
        prefix = rf"^(?: [a-z]+){{0,6}}? (?:{aliases})"
        number = regexp_replace(
            regexp_extract(choice, prefix + _VERSION, 1), r"^(\d)$", "$1.0"
        )
        suffix = when(choice.rlike(_OR_LATER), "-or-later").otherwise("")
        version = when(number != "", concat(number, suffix))
        is_match = choice.rlike(rf"{prefix}(?:\b|v\d)")
        return when(is_match, concat_ws(":", lit(f"under_{name}"), version))

    return coalesce(
        *(match_license(name, aliases) for name, _, aliases in NAMED_LICENSES)
    )


def _apply_rules(identifiers: Column) -> Column:
    """Apply the rules in order, masking each rule's matches so later rules cannot reuse them."""

    def build_state(remaining: Column, names: Column, family: Column) -> Column:
        return struct(
            remaining.alias("rest"), names.alias("names"), family.alias("family")
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        versions = regexp_extract_all(state["rest"], rule["pattern"], 1)
        names = transform(
            versions,
            lambda version: concat_ws("-", rule["name"], nullif(version, lit(""))),
        )
        next_state = build_state(
            regexp_replace(state["rest"], rule["pattern"], lit(f"<{UNKNOWN}>")),
            array_union(state["names"], names),
            greatest(state["family"], rule["family"]),
        )
        return when(rlike(state["rest"], rule["pattern"]), next_state).otherwise(state)

    def build_result(state: Column) -> Column:
        fallback = when(state["rest"].rlike(f"<(?!{UNKNOWN}>)"), UNKNOWN).otherwise(
            "none"
        )
        family = coalesce(get(lit(list(FAMILIES)), state["family"]), fallback)
        return struct(
            sort_array(state["names"]).alias("licenses"),
            family.alias("license_family"),
            identifiers.alias("license_sentences"),
        )

    sequence = array_join(
        transform(identifiers, lambda x: format_string("<%s>", x)), ""
    )
    has_known_id = exists(identifiers, lambda x: x != UNKNOWN)
    rules = when(has_known_id, array(*map(_rule_to_struct, RULES))).otherwise(array())
    initial_state = build_state(sequence, array().cast("array<string>"), lit(-1))
    return aggregate(rules, initial_state, apply_rule, build_result)


def _rule_to_struct(rule: LicenseRule) -> Column:
    """Build a rule struct with a regex over `<identifier>`s. Group 1 captures any version granted."""

    def to_regex(match: re.Match) -> str:
        version = "(?::([^>]+))?" if match[0] == f"under_{rule.name}" else "(?::[^>]+)?"
        sentence = f"(?:<{re.escape(match[0])}{version}>)"
        return {"...": _BODY, "(": "(?:", " ": ""}.get(match[0], sentence)

    return struct(
        lit(rule.name).alias("name"),
        lit(FAMILIES.index(rule.family)).alias("family"),
        lit(_RULE_PART.sub(to_regex, rule.sentences) + "()").alias("pattern"),
    )
