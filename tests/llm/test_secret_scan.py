import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import assert_columns_preserved, make_documents_df, read_rows
from tremorline.llm.secret_scan import (
    ALLOW_LIST,
    scan_secrets,
    secret_findings,
    window_entropies,
)

# All keys, tokens and passwords in this file are fake test data.
RANDOM_KEY = "q7Zp3LxV9mK2dRt8WbN5yHc4"
ALPHABETS = [
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_letters + "+/",
]


def collect_findings(
    spark, texts: list[str | None], **options: object
) -> list[list[tuple]]:
    return [
        list(map(tuple, row.secrets))
        for row in sorted(
            scan_secrets(make_documents_df(spark, texts), **options).collect()
        )
    ]


def brute_force_pattern_spans(text: str) -> list[str]:
    assignment = r"""(?:password|passwd|secret|token|api_key|apikey)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", f"(?i){assignment}", 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(findings)]


def test_pattern_findings_match_brute_force_without_false_positives(spark, corpus):
    docs = read_rows(corpus)
    rows = secret_findings(spark, corpus).collect()
    for doc, row in zip(docs, rows, strict=True):
        spans = brute_force_pattern_spans(doc["text"] or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[:5] == (
            doc["doc_id"],
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ] == spans
        assert spans or not row.spans


def test_pattern_edge_cases(spark):
    cases = {
        "😀é API_Key' : 'abcdefgh'": [("assign", 3, 23)],
        "token=abcdefg": [],
        # The first match consumes the second assignment's key as its value, which is too short to report.
        "token=token: abcdefghij": [],
        "ſecret=abcdefgh toKen=abcdefgh": [],
        "AKIA" + "A" * 11: [],
        "AKIA" + "A" * 12: [("access", 0, 16)],
        "a" * 31: [],
        "secret=" + "a" * 32: [("assign", 0, 39), ("hex", 7, 39)],
        "": [],
        None: [],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_entropy_detection_has_high_recall_on_random_keys(spark, alphabet):
    rng = random.Random(0)
    findings = collect_findings(
        spark, [f"use {''.join(rng.choices(alphabet, k=32))} here" for _ in range(200)]
    )
    assert (
        sum(any(kind == "entropy" for kind, *_ in spans) for spans in findings) >= 190
    )


def test_sliding_window_detects_key_in_low_entropy_string(spark):
    [[(kind, start, end)]] = collect_findings(
        spark, ["A" * 500 + RANDOM_KEY + "A" * 500]
    )
    assert kind == "entropy" and 490 <= start <= 500 and 524 <= end <= 534


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "Zwölfboxkampfjurymitgliedschaft",
        "org/wiki/Quick_brown_fox_jumps_2021",
        "getBackgroundColorWithFuzzyMix",
        "id/3f2b8c1e-9a47-4d06-b5e3-7c0d1a9f6e82",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert all(collect_findings(spark, false_positives, allow_list=[]))
    assert not any(collect_findings(spark, false_positives))
    assert collect_findings(
        spark, [f"token={RANDOM_KEY}"], allow_list=[*ALLOW_LIST, "q7Z.*"]
    ) == [[("assign", 0, 30)]]


def test_masks_overlapping_findings_once_and_preserves_columns(spark, cluttered):
    masked_df = scan_secrets(
        make_documents_df(spark, [f"é token={RANDOM_KEY} and {RANDOM_KEY}.", None]),
        mask="#",
    )
    assert [row.redacted for row in sorted(masked_df.collect())] == ["é # and #.", ""]
    assert_columns_preserved(scan_secrets(cluttered).collect())


@given(st.text("abcde", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, width):
    windows = (
        Counter(text[start : start + width]) for start in range(len(text) - width + 1)
    )
    expected = [
        -sum(count / width * math.log2(count / width) for count in counts.values())
        for counts in windows
    ]
    assert list(window_entropies(text, width)) == pytest.approx(expected, abs=1e-9)
