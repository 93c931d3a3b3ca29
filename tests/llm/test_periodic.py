"""Runs of repeated words against a plain search over all periods."""

import random

from churnlens.llm.periodic import collapse_repeats, find_runs, lyndon_lengths, run_summary, without_repeats


def plain_runs(words, times, least):
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(all(run[k] == run[k + q] for k in range(len(run) - q)) for q in range(1, period))
            if end > start and len(run) >= max(times * period, least) and not smaller:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(2000):
        words = [rng.randrange(rng.choice((1, 2, 3, 6))) for _ in range(rng.randrange(30))]
        for times, least in ((2, 2), (3, 4), (4, 6)):
            assert find_runs(words, times, least) == plain_runs(words, times, least), words


def test_lyndon_lengths_by_definition():
    rng = random.Random(6)
    for _ in range(1000):
        codes = [rng.randrange(3) for _ in range(rng.randrange(16))]
        longest = [next((j for j in range(i + 1, len(codes)) if codes[j:] < codes[i:]), len(codes)) - i for i in range(len(codes))]
        assert lyndon_lengths(codes) == longest


def test_overlapping_runs_keep_the_first_period_of_each():
    words = "x a b a b a b a b c c c c c c y".split()
    runs = find_runs(words, times=4, least=6)
    assert runs == [(1, 8, 2), (9, 6, 1)]
    assert " ".join(without_repeats(words, runs)) == "x a b c y"


def test_odd_documents(spark):
    # Made-up texts: null, empty, white space only, one word, repeated rows, and a long text of one word.
    texts = [None, "", " \t\n", "one", "go " * 6, "go " * 6, "no break " * 3, "a " * 300_000]
    docs = spark.createDataFrame([(i, "old", t) for i, t in enumerate(texts)], "doc_id long, runs string, text string")
    found = collapse_repeats(docs).orderBy("doc_id").collect()
    assert [len(r.runs) for r in found] == [0, 0, 0, 0, 1, 1, 0, 1]
    assert [r.collapsed for r in found] == ["", "", "", "one", "go", "go", "no break no break no break", "a"]
    summary = run_summary(collapse_repeats(docs)).orderBy("doc_id").collect()
    assert (summary[7].start, summary[7].length, summary[7].period, summary[7].exponent_milli) == (0, 300_000, 1, 300_000_000)
    assert summary[0].start is None and summary[0].collapsed_sha256 == summary[1].collapsed_sha256
    assert collapse_repeats(docs.limit(0)).count() == 0
