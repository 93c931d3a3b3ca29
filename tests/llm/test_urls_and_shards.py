"""URL verdicts, uniform shuffling and source mixing against plain recomputation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm.mixing import mix_sources, repetition_rates, tempered_weights
from churnlens.llm.sharding import communication_matrix, hypergeometric, shard_assignment, shuffle_into_shards
from churnlens.llm.url_filter import judge_urls

ENTRY = "host string, path string"


def covers(host, path, entry):
    return (host == entry[0] or host.endswith("." + entry[0])) and path.startswith(entry[1])


def expected_verdict(url, blocklist, rules):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(r[0] + r[1]), r[2] == "block", r) for r in rules if covers(host, path, r)]
    if fits:
        rule = max(fits)[2]
        return host, path, rule[0] + rule[1], rule[2]
    return host, path, None, "block" if any(covers(host, path, b) for b in blocklist) else "allow"


@pytest.fixture(scope="module")
def urls():
    rng = np.random.default_rng(0)
    hosts = [f"{a}{b}.{c}" for a in ("", "www.", "M.") for b in ("spam", "news", "shop", "a.b") for c in ("org", "com", "co.uk")]
    paths = ["", "/", "/en", "/en/12", "/en/1?x=/fr/", "/fr/a#top", "/de/", "?q=1", "#x"]
    found = [f"http{'s' * int(rng.integers(2))}://{h}{p}" for h in hosts for p in paths]
    return [*found, *found[:5], None, "", "spam.org/en/", "ftp://", "x://y://spam.org/"]


@pytest.mark.parametrize("filter_bytes", [16 << 20, 1])
def test_verdicts_equal_plain_matching(spark, urls, filter_bytes):
    blocklist = [("spam.org", "/"), ("shop.com", "/en/1"), ("a.b.co.uk", ""), ("SPAM.com", "/fr/")]
    rules = [("org", "/", "allow"), ("spam.org", "/fr/", "block"), ("com", "/de/", "block"), ("com", "/de/", "allow"), ("uk", "/en/1", "allow")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    odd = [(None, "/"), ("x.org", None)]
    got = judge_urls(
        pages,
        spark.createDataFrame([*blocklist, *odd, blocklist[0]], ENTRY),
        spark.createDataFrame([*rules, (None, "/", "block")], ENTRY + ", verdict string"),
        max_filter_bytes=filter_bytes,
    )
    low = [(h.lower(), p) for h, p in blocklist]
    assert {r["page_id"]: tuple(r)[1:] for r in got.collect()} == {i: expected_verdict(u, low, rules) for i, u in enumerate(urls)}


def test_long_lists_have_no_false_answers(spark):
    pages = spark.range(4000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), "id", F.lit(".net/p")).alias("url"))
    blocklist = spark.range(0, 4000, 7).select(F.concat(F.lit("h"), "id", F.lit(".net")).alias("host"), F.lit("/").alias("path"))
    got = judge_urls(pages, blocklist, spark.createDataFrame([], ENTRY + ", verdict string"))
    assert {r["page_id"] for r in got.where("verdict = 'block'").collect()} == set(range(0, 4000, 7))


def test_no_pages_and_no_entries(spark):
    none, rules = spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], ENTRY + ", verdict string")
    assert judge_urls(none, rules.drop("verdict"), rules).collect() == []
    assert judge_urls(none, spark.createDataFrame([("a.org", "/")], ENTRY), rules).collect() == []


def test_matrix_keeps_both_margins():
    matrix = communication_matrix([50, 0, 7, 143], [67, 67, 66], seed=1)
    assert matrix.sum(axis=1).tolist() == [50, 0, 7, 143] and matrix.sum(axis=0).tolist() == [67, 67, 66]


def test_draws_from_huge_populations():
    rng = np.random.default_rng(2)
    draws = [hypergeometric(rng, 10**10, 3 * 10**10, 10_000) for _ in range(400)]
    assert abs(np.mean(draws) - 2500) < 10 and 35 < np.std(draws) < 52
    assert hypergeometric(rng, 2 * 10**9, 0, 5) == 5


@pytest.mark.parametrize("block", [100_000, 40])
def test_shards_are_exact_and_keep_every_row(spark, block):
    rows = [(i % 500, None if i % 50 == 0 else f"t{i % 400}", -1) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(7)
    got = shuffle_into_shards(docs, 6, rows_per_block=block).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(r[:2] for r in rows)
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(6)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert {len(v) for v in slots.values()} == {167, 168}


def test_shuffle_is_uniform(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id")).coalesce(3)
    got = shuffle_into_shards(docs, 6).toPandas()
    table = np.histogram2d(got["doc_id"], got["shard"], bins=[12, 6])[0]
    assert ((table - 6000 / 72) ** 2 / (6000 / 72)).sum() < 110  # 55 degrees of freedom
    assert abs(np.corrcoef(got["doc_id"], got["slot"])[0, 1]) < 0.06


def test_more_shards_than_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "ä"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in shard_assignment(docs, 5).collect()}
    assert got[1]["size"] == 10 and got[2]["size"] == 8 and got[2]["text_crc32"] == 0
    assert shard_assignment(docs.limit(0), 5).collect() == []


def test_poisson_table_is_the_law(spark):
    docs = spark.createDataFrame([("a", "x" * 100), ("b", "x" * 100)], "source string, text string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    for row in repetition_rates(docs, weights).collect():
        rate = {"a": 0.5, "b": 1.5}[row["_source"]]
        law = np.cumsum([math.exp(-rate) * rate**k / math.factorial(k) for k in range(20)])
        assert np.allclose(row["_cumulative"][:20], law)


def test_mix_reaches_the_target_weights(spark):
    rows = [(i, "word" * 5, "big" if i % 10 else None, i) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy long")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 0.0)], "source string, weight double")
    got = mix_sources(docs, weights, passes=1.0)
    assert got.columns == ["doc_id", "text", "source", "copy"]
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 500 and abs(counts[None] - 10_000) < 500
    copies = Counter(r["copy"] for r in got.where("source is null").collect())
    assert copies[0] > 1900 and copies == Counter(r["copy"] for r in mix_sources(docs, weights).where("source is null").collect())


def test_high_rates_empty_texts_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "ab" if i < 10 else "x" * 1000, "s" if i < 10 else "l") for i in range(20)] + [(99, None, "n")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s", 1.0), ("l", 0.0)], "source string, weight double")
    counts = {r["source"]: r["count"] for r in mix_sources(docs, weights).groupBy("source").count().collect()}
    assert abs(counts["s"] - 5010) < 400 and "l" not in counts
    assert mix_sources(docs.limit(0), tempered_weights(docs.limit(0))).collect() == []


def test_mixing_passes_a_column_named_rate(spark):
    docs = spark.createDataFrame([(1, "a", "x", 0.5)], "doc_id long, text string, source string, rate double")
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    assert mix_sources(docs, weights).columns == [*docs.columns, "copy"]


def test_rules_that_end_in_a_slash_need_a_path(spark):
    # Made-up URLs, against a rule for all paths of .org and a blocklist of whole hosts.
    urls = ["https://free-bets.example.com", "https://free-bets.example.com?x=1", "https://free-bets.example.com/a", "https://news.example.com", "https://free-bets.example.org", "https://free-bets.example.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("free-bets.example.com", ""), ("free-bets.example.org", "")], "host string, path string")
    rules = spark.createDataFrame([("org", "/", "allow")], "host string, path string, verdict string")
    found = judge_urls(pages, blocked, rules).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "block", "allow", "block", "allow"]
    assert [r.rule for r in found] == [None] * 5 + ["org/"]
