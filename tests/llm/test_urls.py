"""Tests for URL rules and host reputation. All hosts and outcomes are synthetic."""

import pytest

from tests.llm.support import run_duckdb_query, create_documents_df
from tests.support.frames import assert_same_rows, create_df, collect_tuples
from tests.support.steps import pairs_all_rows, recorded_steps
from tierwatch.llm import queries, sql
from tierwatch.llm.urls import host_reputation, classify_urls
from tierwatch.operators import joins

PAGES_SCHEMA = "page_id bigint, url string"
OUTCOMES_SCHEMA = "url string, bad int"


def create_outcomes_df(spark, counts_by_host: dict[str, tuple[int, int]]):
    """Create one outcome row per page from each host's (bad pages, total pages) counts."""
    rows = [
        (f"http://{host}/", int(page < num_bad))
        for host, (num_bad, num_pages) in counts_by_host.items()
        for page in range(num_pages)
    ]
    return create_df(spark, OUTCOMES_SCHEMA, rows)


def test_url_verdicts_match_reference_sql_without_python_udfs_or_cross_joins(
    spark, sample
):
    columns, expected = run_duckdb_query(sample, "pages", sql.URL_RULE_MATCHES)
    with recorded_steps() as plans:
        actual = collect_tuples(
            queries.url_verdicts(spark, sample), *columns, "verdict"
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(
        verdict == queries.URL_RULES.get(rule, "allow") for *_, rule, verdict in actual
    )
    assert not any(
        "Python" in plan or "Arrow" in plan or pairs_all_rows(plan) for plan in plans
    )


def test_rule_matching_handles_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://Example.COM/en/x?y/#z": (
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://É.net/FR/": ("É.net", "/FR/", None, "allow"),
        "x://net#/es/": ("net", "", None, "allow"),
        "://net/es/a://b\n"
        + "c" * 100_000: ("net", "/es/a://b\n" + "c" * 100_000, "net/es/", "block"),
    }
    pages_df = create_documents_df(
        spark, [(None, url) for url in [*expected] * 2], PAGES_SCHEMA
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "1 AS bad_rate")
    actual = collect_tuples(
        classify_urls(pages_df, create_outcomes_df(spark, {}), queries.URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert_same_rows(actual, [(url, *parts) for url, parts in expected.items()] * 2)
    assert classify_urls(pages_df.limit(0), create_outcomes_df(spark, {})).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_verdict_uses_host_and_domain_reputation(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    counts_by_host = {
        f"{host}.good{domain}.co.uk": (host % 3, 20)
        for host in range(6)
        for domain in range(8)
    }
    counts_by_host |= {f"{host}.spam.co.uk": (19, 20) for host in range(6)}
    counts_by_host |= {
        "unlucky.good1.co.uk": (2, 2),
        "rogue.good2.co.uk": (190, 200),
        "honest.spam.co.uk": (4, 200),
    }
    expected = {
        "unlucky.good1.co.uk": "allow",
        "rogue.good2.co.uk": "block",
        "honest.spam.co.uk": "allow",
        "0.spam.co.uk": "block",
        "new.co.uk": "allow",
        "10.0.0.1:80": "allow",
    }
    counts_by_host |= {f"{host}.worse.co.uk": (20, 20) for host in range(6)}
    expected["me@new.worse.co.uk:8080"] = "block"
    pages_df = create_documents_df(
        spark, [(1, f"https://{host}/") for host in expected], PAGES_SCHEMA
    )
    assert (
        dict(
            collect_tuples(
                classify_urls(pages_df, create_outcomes_df(spark, counts_by_host)),
                "host",
                "verdict",
            )
        )
        == expected
    )


def test_host_rates_within_sampling_noise_shrink_to_pooled_mean(spark):
    rates = collect_tuples(
        host_reputation(
            create_outcomes_df(
                spark, {f"{n}.a.org": (1 + n % 3, 10) for n in range(30)}
            )
        ),
        "bad_rate",
    )
    assert [rate for (rate,) in rates] == pytest.approx([0.2] * 30, abs=0.01)
