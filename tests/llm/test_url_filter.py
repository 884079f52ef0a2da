"""Test that the Bloom filter cascade is exact on its key universe and that URL verdicts match brute-force rule matching."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelrank.llm import bloom_cascade, jobs
from reelrank.llm.bloom_cascade import BloomCascade
from reelrank.llm.jobs_sql import URL_VERDICTS_SQL
from reelrank.llm.url_filter import evaluate_url_rules
from tests.llm.corpus import documents
from tests.support import assert_same_rows, explain_plan, collect_tuples

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://org?x=/",
        "http://.org/#/es/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/1",
        "http://example.org/ES/",
        "http://example.org/es",
        "http://badexample.org/es/",
    ),
    *(
        "http://example.org/en/12?x",
        "http://example.org/en/2",
        "http://example.org:80/es/",
        "http://É.example.com/de/",
    ),
    *(
        "x?u=://a.com/fr/://b.com/de/",
        "http://casino.com/fr/",
        "http://casino.com/",
        "http://a\nb.com/de/\n",
    ),
    *(
        "http://occasinos.net/",
        "http://example.org./es/",
        f"http://{'a.' * 20_000}com/de/{'x' * 50_000}",
    ),
]


@pytest.fixture
def odd(tmp_path):
    pq.write_table(
        pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}),
        tmp_path / "pages.parquet",
    )
    return str(tmp_path)


def test_cascade_is_exact_despite_high_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "BITS_PER_KEY", 6)
    universe_df = spark.range(60_000).toDF("key")
    cascade = BloomCascade.build(
        universe_df.filter("key % 17 = 0"), universe_df, max_bytes=2**20
    )
    assert len(cascade.levels) >= 3
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("key") % 17 == 0)
    ).isEmpty()


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_verdicts_match_sql_without_join_shuffle_or_python_udf(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    assert not [
        operator
        for operator in ("Join", "Exchange", "Python", "Arrow")
        if operator in explain_plan(verdicts_df)
    ]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        assert_same_rows(verdicts_df, connection.sql(URL_VERDICTS_SQL).to_arrow_table())


@pytest.mark.parametrize("max_cascade_bytes", [2**20, 0], ids=["cascade", "join"])
def test_handles_rule_ties_blocklists_and_invalid_rules(spark, max_cascade_bytes):
    rules = [
        ("allow", "A.net", "/x"),
        ("block", "a.net", "/x"),
        ("allow", "a.net", "/xy"),
    ] * 2
    rules += [("allow", "ok.bad.net", None)]
    rules += [
        ("block", None, "/"),
        ("block", "", ""),
        ("perhaps", "net", ""),
        (None, "net", ""),
    ]
    urls = [
        "http://a.net/x",
        "http://a.net/xyz",
        "http://www.bad.net",
        "http://ok.bad.net/",
        "http://b.net/",
        None,
    ]
    pages_df = documents(
        spark, [*enumerate(urls), (None, urls[0]), (None, urls[0])], PAGES
    )
    blocklist_df = spark.createDataFrame(
        [("bad.net",), ("BAD.net",), (None,)], "host string"
    )
    verdicts_df = evaluate_url_rules(
        pages_df,
        spark.createDataFrame(rules, RULES),
        blocklist_df,
        max_cascade_bytes=max_cascade_bytes,
    )
    assert sorted(collect_tuples(verdicts_df.drop("host", "path")), key=str) == [
        (0, "a.net/x", "block", False),
        (1, "a.net/xy", "allow", False),
        (2, None, "block", True),
        (3, "ok.bad.net", "allow", True),
        (4, None, "allow", False),
        (5, None, "allow", False),
        *[(None, "a.net/x", "block", False)] * 2,
    ]


def test_large_varied_rule_set_matches_brute_force_and_keeps_plan_small(spark):
    rng = random.Random(5)

    def generate_host_and_path():
        return ".".join(
            rng.choices("ab", k=rng.randint(1, 6))
        ), "/" + "é" * rng.randint(0, 150)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(2000)
    ]
    url_parts = [generate_host_and_path() for _ in range(300)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append((page_id, *max(matching_rules, default=(0, "allow", None))[1:]))
    pages_df = documents(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGES,
    )
    verdicts_df = evaluate_url_rules(pages_df, spark.createDataFrame(rules, RULES))
    assert explain_plan(verdicts_df).count("substring_index") < 10
    assert (
        sorted(collect_tuples(verdicts_df.select("page_id", "verdict", "rule")))
        == expected
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert evaluate_url_rules(
        documents(spark, [], PAGES), spark.sql(jobs.URL_RULES)
    ).isEmpty()
    verdicts_df = evaluate_url_rules(
        documents(spark, [(1, "http://a/b")], PAGES), spark.createDataFrame([], RULES)
    )
    assert collect_tuples(verdicts_df) == [(1, "a", "/b", None, "allow", False)]
