"""Detect and redact PII using fixed patterns and a semi-Markov conditional random field.

The patterns match email and IP addresses, valid card numbers and international phone numbers. The
model adds entities that depend on context or have no fixed format: names, street addresses, dates
of birth, credentials, and account, identity and local phone numbers. No shuffle is needed.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Sequence
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from wickwork.llm.frames import apply_in_blocks, let, share, with_fields
from wickwork.llm.pii.crf import SpanModel, train
from wickwork.llm.pii.examples import generate_synthetic_examples
from wickwork.llm.pii.patterns import Span, pattern_spans
from wickwork.llm.pii.segments import Tokens

_NUM_SYNTHETIC_EXAMPLES = 3600
_SCHEMA = "spans array<struct<kind:string,start:int,end:int>>, redacted_text string"


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add the PII `spans` (`kind`, `start`, `end`) detected in `text`, and `redacted_text`.

    Pattern matches precede model predictions, each sorted by kind and start. Offsets are in code
    points. The model labels the whole text, but predictions fully covered by pattern matches are
    dropped. Redaction replaces spans with placeholders like `[EMAIL]`. Overlapping spans are merged
    and take the kind of the earliest span, or the longest in a tie.

    Rows are scanned independently and without truncation, so duplicates get identical results and
    empty input gives empty output. Null or empty texts have no spans and are left unchanged. Other
    columns pass through, including nulls, unless their names collide with an output column.
    """
    model_bc = share(docs, model or built_in_model())
    detected = apply_in_blocks(
        partial(_detect_and_redact, model=model_bc), _SCHEMA, col("text")
    )
    result = let(
        detected,
        lambda x: x.withField("redacted_text", coalesce(x["redacted_text"], "text")),
    )
    return with_fields(docs, result)


def fit_model(labelled: DataFrame, max_examples: int = 10_000) -> SpanModel:
    """Train on a sample of at most `max_examples` sentences, each with `text` and `spans`."""
    examples_df = labelled.select("text", "spans").dropna().distinct()
    sample = examples_df.orderBy(xxhash64("text", "spans")).take(max_examples)
    return train(
        [(text, [Span(**span.asDict()) for span in spans]) for text, spans in sample]
    )


@cache
def built_in_model() -> SpanModel:
    """Train the default model on synthetic sentences. Deterministic; takes a few seconds."""
    return train(generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES))


def _detect_and_redact(texts: pa.Array, model: Broadcast) -> tuple:
    """Return each text's spans and its redacted text, which is None if there are no spans."""
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    strings = texts.to_pylist()
    predicted = _predict_spans(strings, model.value)
    # Prefilter: every pattern requires at least one of these characters.
    is_candidate = pc.match_substring_regex(texts, "[0-9@]").to_numpy(
        zero_copy_only=False
    )
    for row in {*np.flatnonzero(is_candidate).tolist(), *predicted}:
        text = strings[row]
        pattern_matches = pattern_spans(text)
        covered = np.zeros(len(text), bool)
        for span in pattern_matches:
            covered[span.start : span.end] = True
        model_spans = (
            span for span in predicted[row] if not covered[span.start : span.end].all()
        )
        spans[row] = pattern_matches + sorted(model_spans)
        if spans[row]:
            redacted[row] = _redact(text, spans[row])
    return spans, redacted


def _predict_spans(texts: Sequence[str], model: SpanModel) -> dict[int, list[Span]]:
    """Return predicted spans by row, labelling all texts in one pass as independent sequences."""
    offsets = list(accumulate((len(text) + 1 for text in texts), initial=0))
    spans_by_row = defaultdict(list)
    for kind, start, end in model.spans(
        Tokens("\n".join(texts), list(pairwise(offsets)))
    ):
        row = bisect(offsets, start) - 1
        spans_by_row[row].append(Span(kind, start - offsets[row], end - offsets[row]))
    return spans_by_row


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
