"""Detect credentials in text using known patterns and sliding-window entropy over long strings."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from tremorline.llm.corpus import read_documents, sanitize_text
from tremorline.llm.spans import replace_spans

# Known secret patterns. A finding spans the full match; an assignment counts if its value (group 2) is long enough.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_VALUE_LENGTH = 8

WINDOW = 20
# Entropy threshold for each character class, in bits per character. About 95% of random windows reach it.
ENTROPY_THRESHOLDS = {
    "0-9a-f": 3.0,
    "0-9A-F": 3.0,
    "0-9a-z": 3.5,
    "0-9A-Z": 3.5,
    "A-Za-z0-9+/_-": 3.75,
}
_CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}"

# Patterns for long strings that are not secrets. An entry must match the full candidate.
ALLOW_LIST = (
    # Words, numbers, camel-case names, and paths or slugs made of them.
    r"[+/_-]*+(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++|[0-9])[0-9]*+(?:[+/_-]++|$))++",
    # UUIDs.
    r"(?i:(?:.*[/_-])?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    # Integrity hashes of web resources and packages.
    r"sha(?:1|256|384|512)-.*",
    # Placeholders and sequential letters or digits.
    r"(?i:.*(?:example|placeholder|abcdefgh|01234567).*)",
)

_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int


def window_entropies(string: str, window_size: int = WINDOW) -> Iterator[float]:
    """Yield each sliding window's Shannon entropy in bits per character. Each step updates only two counts."""
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = defaultdict(int), 0.0
    for index, incoming in enumerate(string):
        if index >= window_size:
            outgoing = string[index - window_size]
            counts[outgoing] -= 1
            total -= terms[counts[outgoing] + 1] - terms[counts[outgoing]]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if index >= window_size - 1:
            yield math.log2(window_size) - total / window_size


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged = []
    for span in spans:
        if merged and span.start <= merged[-1].end:
            merged[-1] = Span(merged[-1].start, max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _find_high_entropy_spans(text: str, allow_list: Sequence[str]) -> list[Span]:
    """Return the candidate spans covered by windows that meet the entropy threshold for their character class."""
    spans = []
    for candidate in re.finditer(_CANDIDATE_PATTERN, text):
        if any(re.fullmatch(pattern, candidate[0]) for pattern in allow_list):
            continue
        for char_class, threshold in ENTROPY_THRESHOLDS.items():
            for match in re.compile(f"[{char_class}]{{{WINDOW},}}").finditer(
                text, *candidate.span()
            ):
                windows = enumerate(window_entropies(match[0]), match.start())
                spans += _merge_spans(
                    Span(start, start + WINDOW)
                    for start, entropy in windows
                    if entropy >= threshold
                )
    return _merge_spans(sorted(spans))


def _find_pattern_spans(text: str, kind: str) -> list[Span]:
    matches = re.finditer(SECRET_PATTERNS[kind], text, re.ASCII)
    return [
        Span(*match.span())
        for match in matches
        if kind != "assign" or len(match[2]) >= MIN_VALUE_LENGTH
    ]


def secret_spans(text: str = "text", allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return a text's findings as ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start then kind.

    Kinds are ordered as in ``SECRET_PATTERNS``, followed by ``entropy``. Only spans of different kinds can overlap.
    The allow-list suppresses only entropy findings. A null or empty text has no findings.
    """

    def scan(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for kind, pattern in {**SECRET_PATTERNS, "entropy": _CANDIDATE_PATTERN}.items():
            # Prefilter with Arrow's regex engine, which is much faster and rules out most texts.
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                row_text = texts[row].as_py()
                spans = (
                    _find_pattern_spans(row_text, kind)
                    if kind in SECRET_PATTERNS
                    else _find_high_entropy_spans(row_text, allow_list)
                )
                findings[row] += [{"kind": kind, **span._asdict()} for span in spans]
        return pa.array(
            [sorted(spans, key=lambda span: span["start"]) for spans in findings],
            _SPANS_ARROW_TYPE,
        )

    return arrow_udf(scan, _SPANS_SCHEMA)(sanitize_text(text))


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``secrets`` (see ``secret_spans``) and ``redacted``, the text with each merged span replaced by ``mask``.

    No rows are dropped, and each is scanned independently of its id. A null text is treated as empty.
    """
    scanned = docs.withColumn("secrets", secret_spans(text, allow_list))
    return scanned.withColumn(
        "redacted", replace_spans(sanitize_text(text), col("secrets"), mask)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(serialize_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("secrets").alias("spans"),
    )
