"""Tests for secret detection against reference regexes and on unseen keys. All credentials here are fake."""

import random
import re
import string
from hashlib import sha256

import pytest

from tests.llm.support import create_documents_df, text
from tests.support.frames import read_rows, collect_tuples
from tierwatch.llm import queries
from tierwatch.llm.secrets import (
    build_training_samples,
    find_secrets,
    train_secret_model,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 3
IDENTIFIERS = (
    "getUserAccountBalance MAX_RETRY_ATTEMPTS_PER_HOST internationalization parse_http_response_v2 "
    "usr/local/share/applications AbstractSingletonProxyFactoryBean content-security-policy 4111111111111111 "
    "XMLHttpRequestUpload Donaudampfschifffahrt ---------------------- convertUtf8ToUtf16"
).split()


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_secret_model(
        build_training_samples(queries.read_table(spark, sample, "documents"))
    )


def extract_secret_values(spark, model, texts) -> list[list[tuple[str, str]]]:
    result_rows = collect_tuples(
        find_secrets(
            create_documents_df(spark, [(None, content) for content in texts]), model
        ),
        "text",
        "secrets",
    )
    return [
        [(span.kind, content[span.start : span.end]) for span in spans]
        for content, spans in result_rows
    ]


def test_sample_spans_match_regexes_with_few_extra_detections(spark, sample):
    rules = [
        (
            "assign",
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    results_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample).collect()
    }
    num_docs_with_extra_spans = 0
    for doc_id, content, *_ in read_rows(sample, "documents"):
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, content)
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [serialized_spans.count(kind) for kind, *_ in rules]
        assert results_by_id[doc_id][1:5] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        num_docs_with_extra_spans += results_by_id[doc_id].spans != serialized_spans
    assert num_docs_with_extra_spans <= 2 and any(
        row.n_hex for row in results_by_id.values()
    )


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    expected = {
        '😀 PassWord\' : "abcdefgh" token=abcdefg': (1, 0, 0, "assign:2:23"),
        f"apikey={HEX} {ACCESS}": (1, 1, 1, "assign:0:39,hex:7:39,access:40:56"),
        None: (0, 0, 0, ""),
    }
    create_documents_df(spark, list(enumerate(expected))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = [
        row[1:]
        for row in sorted(collect_tuples(queries.secret_spans(spark, str(tmp_path))))
    ]
    assert actual == [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected.values()
    ]


def test_handles_pattern_boundaries_and_edge_cases(spark, model):
    expected = {
        None: [],
        "": [],
        '😀字 PassWord\' : "abcdefgh" token=abcdefg': [("assign", "abcdefgh")],
        "token=token: abcdefgh and ſecret=abcdefgh": [],
        f"apikey={HEX} {ACCESS}": [("assign", HEX), ("hex", HEX), ("access", ACCESS)],
        f"{'a' * 31} {ACCESS[:-1]}": [],
        f"{text('long', 100_000, 'cc')} {HEX}": [("hex", HEX)],
    }
    assert (
        extract_secret_values(spark, model, [*expected] * 2) == [*expected.values()] * 2
    )
    assert extract_secret_values(spark, model, []) == []


def test_detects_unseen_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(0)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        alphanumeric + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 4], k=rng.randint(24, 44)))
        for n in range(400)
    ]
    detections = extract_secret_values(
        spark, model, [f"é {key}." for key in keys] + IDENTIFIERS
    )
    assert sum(
        spans == [("random", key)] for key, spans in zip(keys, detections)
    ) >= 0.97 * len(keys)
    assert not any(detections[len(keys) :])


def test_trains_model_on_empty_corpus(spark):
    model = train_secret_model(build_training_samples(create_documents_df(spark, [])))
    assert extract_secret_values(
        spark, model, [f"secret: {HEX} extraordinarily_long"]
    ) == [[("assign", HEX), ("hex", HEX)]]
