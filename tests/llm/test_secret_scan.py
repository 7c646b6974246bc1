"""Test secret detection against a Python regex reference. All credentials here are fake."""

import math
import random
import re
import time
from collections import Counter
from hashlib import sha256
from string import ascii_letters, ascii_lowercase, digits

import pytest
import regex
from pyspark.sql.functions import col

from shelfgap.llm import queries
from shelfgap.llm.secret_scan import (
    ALLOW_LIST,
    ENTROPY_RULES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_dirty_documents,
)
from tests.plans import get_physical_plan

RANDOM_KEY = "q8Zr3XkT0bVn7LmW2yHd9PsJ4cFg6AuE"

# Each entry is (kind, pattern, capture group, minimum length of that group).
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def plain_entropy_spans(text: str) -> set[tuple]:
    allow_pattern = regex.compile("|".join(ALLOW_LIST))
    spans = set()
    for rule in ENTROPY_RULES:
        for run in re.finditer(f"[{re.escape(rule.alphabet)}]+", text):
            fragments = [
                fragment
                for fragment in allow_pattern.sub(" ", run[0]).split()
                if not allow_pattern.search(fragment)
            ]
            windows = (
                fragment[i : i + rule.window]
                for fragment in fragments
                for i in range(len(fragment) - rule.window + 1)
            )
            if any(round(entropy(window), 9) >= rule.min_bits for window in windows):
                spans.add((rule.kind, *run.span()))
    return spans


def collect_spans(spark, texts, **scan_options) -> list[list[tuple]]:
    rows = collect_sorted_by_id(scan_secrets(documents(spark, texts), **scan_options))
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_query_matches_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "secret",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "Z9Z9Z9", "abc", "0f" * 8]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token:12345678",
        RANDOM_KEY,
        f"é {'ab' * 16} " * 3_000,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    findings_df = queries.secret_findings(spark, str(tmp_path))
    for text, row in zip(texts, collect_sorted_by_id(findings_df), strict=True):
        spans = reference_spans(text or "")
        kind_counts = Counter(span.split(":")[0] for span in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("entropy")
        ] == spans
    assert not any(
        node in get_physical_plan(findings_df) for node in ("Python", "Exchange")
    )


@pytest.mark.parametrize("characters", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_incremental_entropy_matches_per_window_computation(spark, characters):
    rng = random.Random(2)
    window_size = characters.window
    runs = [
        "".join(rng.choices(characters.alphabet[-k:], k=window_size + k - 1))
        for k in range(1, 67)
    ]
    rows = collect_sorted_by_id(
        documents(spark, runs).withColumn(
            "peak", max_window_entropy(col("text"), characters)
        )
    )
    expected = [
        max(
            entropy(run[i : i + window_size]) for i in range(len(run) - window_size + 1)
        )
        for run in runs
    ]
    assert [row["peak"] for row in rows] == pytest.approx(expected, abs=1e-8)


def test_detects_key_embedded_in_low_entropy_run(spark):
    padded = f"{'z' * 200}{RANDOM_KEY}{'z' * 200}"
    assert collect_spans(spark, [f"😀 {RANDOM_KEY}.", padded, "z1" * 200]) == [
        [("entropy_base64", 2, 34)],
        [("entropy_base64", 0, 432)],
        [],
    ]


@pytest.mark.parametrize(
    "alphabet",
    [ascii_lowercase + digits, ascii_letters + digits + "+/"],
    ids=["lower", "mixed"],
)
def test_detects_short_and_lowercase_keys(spark, alphabet):
    # These are fake keys, randomly generated for the test.
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for size in (20, 22, 24, 32)
        for _ in range(100)
    ]
    spans_per_doc = collect_spans(spark, [f"see {key}==" for key in keys])
    exact_matches = Counter(
        len(key)
        for key, spans in zip(keys, spans_per_doc)
        if (4, 4 + len(key)) in [span[1:] for span in spans]
    )
    assert (
        min(exact_matches[20], exact_matches[22], exact_matches[24]) >= 93
        and exact_matches[32] >= 99
    )
    assert all(len(spans) == len(set(spans)) for spans in spans_per_doc)


def test_allow_list_suppresses_only_entropy_findings(spark):
    benign_texts = [
        "the-quick-brown-fox-jumps/over/lazy_dogs/2019",
        "SphinxBlackQuartzJudgeVow",
        ascii_letters + digits,
    ]
    benign_texts += [
        "convertUTF8ToBase64String",
        "ERR_SSL_PROTOCOL_v2Handshake",
        "q8Zr3XkT0bVnEXAMPLE7LmW2yHd",
    ]
    assert all(collect_spans(spark, benign_texts, allow_list=()))
    assert collect_spans(spark, [*benign_texts, "password=changeme"]) == [
        *[[]] * len(benign_texts),
        [("assign", 0, 17)],
    ]


def test_allow_listed_word_does_not_suppress_adjacent_key(spark):
    texts = [
        f"example_{RANDOM_KEY}",
        f"https://hooks.test/example/{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    redacted = [
        row["text"]
        for row in collect_sorted_by_id(redact_secrets(documents(spark, texts)))
    ]
    assert redacted == ["[SECRET]", "https://hooks.[SECRET]", "[SECRET]"]


def test_entropy_spans_match_brute_force_scan(spark):
    rng = random.Random(4)

    def generate_fragment() -> str:
        alphabet = rng.choice(ENTROPY_RULES).alphabet
        key = "".join(
            rng.choices(alphabet[: rng.choice([6, 14, 70])], k=rng.randint(5, 30))
        )
        return rng.choice(
            [
                key,
                key,
                key,
                " ",
                "é",
                "_",
                "example",
                "ToBase64String",
                "z1" * rng.randint(1, 60),
            ]
        )

    texts = ["".join(generate_fragment() for _ in range(5)) for _ in range(300)]
    texts += [
        f"{'z1z'[: offset % 2]}{'z1' * (offset // 2)}{RANDOM_KEY[:14]}"
        for offset in range(55, 95)
    ]
    assert [*map(set, collect_spans(spark, texts, shapes=()))] == [
        *map(plain_entropy_spans, texts)
    ]


def test_scans_megabyte_runs_within_time_limit(spark):
    base64_blob = "".join(
        random.Random(5).choices(ascii_letters + digits + "+/", k=1 << 20)
    )
    start_time = time.monotonic()
    blob_spans, low_entropy_spans = collect_spans(
        spark, [base64_blob, "z1" * (1 << 19)]
    )
    assert blob_spans[0] == ("entropy_base64", 0, 1 << 20) and low_entropy_spans == []
    assert time.monotonic() - start_time < 60


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{"5e" * 20}.tail" é {RANDOM_KEY}': '😀 [SECRET]" é [SECRET]',
        f"﻿{RANDOM_KEY}﻿ and\nAKIA{'Z' * 12}!": "﻿[SECRET]﻿ and\n[SECRET]!",
    } | {text: text for text in EDGE_CASE_TEXTS}
    assert [
        row["text"]
        for row in collect_sorted_by_id(redact_secrets(documents(spark, cases)))
    ] == list(cases.values())


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    rows = collect_sorted_by_id(
        scan_secrets(
            make_dirty_documents(
                documents(spark, [RANDOM_KEY]), "spans", "kind", "start"
            )
        )
    )
    assert [(row["doc_id"], len(row["spans"]), row["kind"]) for row in rows] == [
        (doc_id, 1, "extra") for doc_id in (0, 0, None)
    ]
    assert collect_spans(spark, []) == []
