"""Tests for secret scanning. All passwords, keys and tokens here are fake."""

import base64
import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hearthmark.llm import jobs, jobs_sql
from hearthmark.llm.secret_scan import (
    SECRET_PATTERNS,
    TokenEfficiencyTest,
    find_secrets,
    redact_secrets,
)
from hearthmark.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_sorted_rows, read_input_table

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FAKE_SECRET = "q7Zx9VbK2mWp4RtY8uJc3HnD"


@pytest.fixture(scope="module")
def efficiency():
    return TokenEfficiencyTest(vocabulary_path(jobs.SECRET_SCAN_RANKS_FILE))


def reference_secret_spans(text: str, whole: bool = False) -> list[tuple]:
    matches = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def scan_spans_by_text(spark, efficiency, texts) -> dict:
    secrets_df = find_secrets(make_documents_df(spark, enumerate(texts)), efficiency)
    return {row.text: list(map(tuple, row.secrets)) for row in secrets_df.collect()}


@given(
    st.lists(
        st.sampled_from(
            [
                "toKen",
                "ſecret",
                "api_key",
                "=",
                ": ",
                "'",
                "AKIA",
                "0123456",
                "abcdef",
                "XYZ",
                "é ",
            ]
        )
    )
)
def test_patterns_apply_min_length_filter_after_matching(parts):
    text = "".join(parts)
    for kind, pattern in SECRET_PATTERNS.items():
        expected = [
            span[1:] for span in reference_secret_spans(text) if span[0] == kind
        ]
        assert list(pattern.spans(text)) == expected and (
            not expected or re.search(pattern.hint(), text)
        )


def test_offsets_count_code_points_in_long_text(spark, efficiency):
    prefix = "語🙂 " + generate_text(1, 40_000)
    text = f'{prefix} Token = "{"3fa9" * 5}" {FAKE_SECRET}'
    start = len(prefix) + 10
    expected = [
        ("assign", start, start + 20),
        ("hex", start, start + 20),
        ("random", start + 22, len(text)),
    ]
    assert scan_spans_by_text(spark, efficiency, [text]) == {text: expected}


def test_detects_random_keys_but_not_digests_or_identifiers(spark, efficiency):
    keys = [
        base64.b64encode(random.Random(seed).randbytes(24)).decode()
        for seed in range(200)
    ]
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        digest.hexdigest().upper(),
        "sha256-" + base64.b64encode(digest.digest()).decode(),
        "sha1:" + base64.b32encode(digest.digest()[:20]).decode(),
        "/files/3F2504E0-4F89-41D3-9A0C-0305E82C3301/preview",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean MAX_HTTP2_FRAME_SIZE_BYTES /usr/lib/x86_64-linux-gnu/libz",
        "Donaudampfschifffahrtsgesellschaft " + "-" * 3000,
        generate_text(2, 3000),
    ]
    spans_by_text = scan_spans_by_text(spark, efficiency, [*keys, *non_secrets])
    assert sum(spans_by_text[key] == [("random", 0, 32)] for key in keys) >= 198
    assert [text for text in non_secrets if spans_by_text[text]] == []


def test_distinguishes_single_case_keys_from_identifiers(spark, efficiency):
    # These keys are fake.
    key = "qzjxkvwpfhbdgtrmncylwuxo"
    hyphenated_key = "qzjxkv-wpfhbd-gtrmnc-ylwuxo"
    keys = [
        key,
        f"sk-{key.upper()}",
        f"{key}42",
        f"/services/notifications/incoming/{key}",
        hyphenated_key,
    ]
    identifiers = [
        "internationalization_and_localization",
        "/var/log/2021/03/01/part-00017",
        "TELECOMMUNICATIONS_ACT_1996",
    ]
    expected = {text: [("random", 0, len(text))] for text in keys} | dict.fromkeys(
        identifiers, []
    )
    assert scan_spans_by_text(spark, efficiency, [*keys, *identifiers]) == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, efficiency):
    original = f"é password={'ab12' * 5}.x and {FAKE_SECRET}!"
    redacted = "é password=[REDACTED] and [REDACTED]!"
    rows = [
        (None, original),
        (1, original),
        (1, original),
        *enumerate(EDGE_CASE_TEXTS[:-1]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).withColumn("n_chars", lit(-1))
    )
    redacted_rows = [
        (doc_id, redacted if text == original else text) for doc_id, text in rows
    ]
    expected = [
        (doc_id, text, None if text is None else len(text), *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in redacted_rows
    ]
    assert to_sorted_rows(redact_secrets(docs_df, efficiency)) == to_sorted_rows(
        expected
    )
    assert (
        redact_secrets(docs_df.limit(0), efficiency).count()
        == find_secrets(docs_df.limit(0), efficiency).count()
        == 0
    )


def test_job_matches_reference_rules(spark, data_dir):
    result = jobs.scan_secrets(spark, data_dir)
    assert_matches_sql(
        result.select("doc_id", "n_assign", "n_access", "n_hex"),
        data_dir,
        jobs_sql.SECRET_COUNTS,
    )
    docs = read_input_table(data_dir, "documents")
    matches = {
        doc["doc_id"]: reference_secret_spans(doc["text"], whole=True) for doc in docs
    }
    serialized_spans = {
        doc_id: ",".join("{}:{}:{}".format(*span) for span in spans)
        for doc_id, spans in matches.items()
    }
    expected = [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in serialized_spans.items()
    ]
    assert any(serialized_spans.values()) and to_sorted_rows(
        result.select("doc_id", "base_sha256", "spans")
    ) == to_sorted_rows(expected)


def test_job_includes_key_name_in_assignment_span(spark, tmp_path):
    # These credentials are fake.
    text = f'🙂 API_key": "{"3fa9" * 4}" token=short AKIA{"Z" * 14}'
    make_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = "assign:2:29,hex:13:29,access:43:61"
    assert to_sorted_rows(jobs.scan_secrets(spark, str(tmp_path)).drop("n_random")) == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
