"""Detect and mask personally identifiable information (PII).

Regular expressions detect values with a fixed syntax: email and IP addresses, card and phone
numbers. A conditional random field (CRF) over word shapes detects context-dependent values, such
as a name after a title, a street address, a local phone number or a password.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from tramlake.llm import crf
from tramlake.llm.documents import bounded_sample, text_or_empty
from tramlake.llm.word_shapes import (
    describe,
    extract_word_forms,
    lines_of,
    find_word_spans,
)
from tramlake.llm.workers import make_text_udf

PATTERN_KINDS = ("email", "ip", "card", "phone")
TAGS = (None, "name", "address", "birth_date", "contact", "account", "secret")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# A match counts only if its capture group matched. EMAIL and IP make the group optional so that
# they consume a non-matching run; failing on a long one would take quadratic time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
CARD = re.compile(r"([0-9](?:[ -]?[0-9])+)")
PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")

Span = tuple[str, int, int]


def train_tagger(examples: DataFrame, max_examples: int = 5000) -> crf.LinearChainCRF:
    """Fit the tagger on at most `max_examples` short rows of `text` and `spans`.

    Each span has a `kind` from `TAGS`, a `start` and an `end`. Other spans and nulls are ignored.
    A tagger trained on no examples predicts no spans.
    """
    df = examples.select(
        text_or_empty().alias("text"), array_compact("spans").alias("spans")
    )
    sequences, tags = [], []
    for text, spans in bounded_sample(df, max_examples, "text").collect():
        char_tags = np.zeros(len(text), np.intp)
        for span in spans or ():
            if span.kind in TAGS and None not in (span.start, span.end):
                char_tags[span.start : span.end] = TAGS.index(span.kind)
        lines = lines_of(text.encode())
        for line, offset in zip(lines, _line_offsets(lines)):
            sequences.append(list(extract_word_forms(line)))
            tags.append(
                [
                    char_tags[offset + a : offset + b].max()
                    for a, b in find_word_spans(line)
                ]
            )
    return crf.fit(sequences, tags, len(TAGS), describe)


def find_pii_spans(docs: DataFrame, tagger: crf.LinearChainCRF) -> DataFrame:
    """Return `doc_id`, `text`, `base_spans` (regex matches only) and all `spans` for each row.

    Each span has a `kind`, and a `start` and exclusive `end` in code points. Spans are ordered by
    start and then kind, and spans of different kinds may overlap. Tagger spans contained in a regex
    span are dropped. Null and empty texts have no spans. Detection depends only on a row's text, so
    null or duplicate ids pass through.
    """

    def detect_spans(texts: list[bytes]) -> list[tuple[list[Span], list[Span]]]:
        return list(
            map(
                _combine_spans,
                map(_find_pattern_spans, texts),
                _predict_spans(texts, tagger),
            )
        )

    spans = make_text_udf(
        docs.sparkSession, detect_spans, f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    )("text")
    return docs.select("doc_id", "text", spans.alias("found")).select(
        "doc_id", "text", "found.*"
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping spans with the kind of its first span, e.g. `[email]`."""

    def make_state(masked: Column, end: Column) -> Column:
        return struct(masked.alias("masked"), end.cast("int").alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        gap_text = substring(
            text, acc["end"] + 1, (span["start"] - acc["end"]).cast("int")
        )
        appended = concat(acc["masked"], gap_text, lit("["), span["kind"], lit("]"))
        masked = when(span["start"] >= acc["end"], appended).otherwise(acc["masked"])
        return make_state(masked, greatest(acc["end"], span["end"]))

    def append_suffix(acc: Column) -> Column:
        return concat(acc["masked"], substr(text, acc["end"] + 1))

    return aggregate(spans, make_state(lit(""), lit(0)), merge_span, append_suffix)


def _find_pattern_spans(content: bytes) -> list[Span]:
    has_digit = any(digit in content for digit in b"0123456789")
    detectors = (
        ("email", EMAIL, b"@" in content, bool),
        ("ip", IP, has_digit, _is_valid_ipv4),
        ("card", CARD, has_digit, _is_valid_card),
        (
            "phone",
            PHONE,
            has_digit,
            lambda found: 10 <= len(_extract_digits(found)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, pattern, may_match, is_valid in detectors
        if may_match
        for match in pattern.finditer(content.decode(errors="replace"))
        if match[1] and is_valid(match[0])
    ]


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_valid_ipv4(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_valid_card(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _predict_spans(texts: list[bytes], tagger: crf.LinearChainCRF) -> list[list[Span]]:
    """Predict the spans in each text, decoding the lines of all texts in a single batch."""
    lines = [
        (text_index, offset, line)
        for text_index, text_lines in enumerate(map(lines_of, texts))
        for line, offset in zip(text_lines, _line_offsets(text_lines))
    ]
    batch = crf.Batch(extract_word_forms(line) for _, _, line in lines)
    tags = tagger.decode(batch)
    spans: list[list[Span]] = [[] for _ in texts]
    for line_index in np.unique(
        np.searchsorted(batch.starts, np.flatnonzero(tags), "right") - 1
    ):
        text_index, offset, line = lines[line_index]
        tokens = zip(find_word_spans(line), tags[batch.starts[line_index] :])
        for tag, run in groupby(tokens, key=lambda token: token[1]):
            if tag:
                bounds = [word_span for word_span, _ in run]
                spans[text_index].append(
                    (TAGS[tag], offset + bounds[0][0], offset + bounds[-1][1])
                )
    return spans


def _line_offsets(lines: list[bytes]) -> Iterator[int]:
    return accumulate((len(line) + 1 for line in lines), initial=0)


def _combine_spans(
    base: list[Span], predicted: list[Span]
) -> tuple[list[Span], list[Span]]:
    """Return sorted (regex spans, all spans), dropping predictions contained in a regex span."""
    spans, max_regex_end = [], 0
    for kind, start, end in sorted(base + predicted, key=lambda span: span[1]):
        if kind in PATTERN_KINDS:
            max_regex_end = max(max_regex_end, end)
        if kind in PATTERN_KINDS or end > max_regex_end:
            spans.append((kind, start, end))
    return [span for span in spans if span[0] in PATTERN_KINDS], spans
