"""SimHash groups and benchmark leaks against brute force."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.decontaminate import drop_contaminated, find_leaks, greedy_tiles, window_hashes
from churnlens.llm.simhash import drop_near_duplicates, fingerprint, near_links, simhash_groups

DOCS = "doc_id long, text string"


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(fps, max_bits):
    root = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (int(fps[i]) ^ int(fps[j])).bit_count() <= max_bits and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "A b C", "the THE the the", "É é\u00a0x y z\x0bw", "a b c d " * 300_000])
def test_fingerprint_by_definition(text):
    assert fingerprint(text) == (plain_fingerprint(text) if len(text or "") < 10_000 else plain_fingerprint("a b c d " * 300_000))


def test_shingle_hash_is_the_one_spark_has(spark):
    row = spark.sql("select xxhash64('the and of') as h").first()
    assert row["h"] % 2**64 == fingerprint("the and of")


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, max_bits):
    """Random values, chains of close ones, and a crowd that shares most bits."""
    rng = np.random.default_rng(max_bits)
    values = list(rng.integers(0, 2**63, 150))
    for start in values[:20]:
        for _ in range(5):
            start = int(start) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False))
            values.append(start)
    values += [int(values[0]) ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 12, (200, 3))]
    fps = np.unique(np.array(values, dtype=np.int64))
    distinct = spark.createDataFrame([(int(f), i) for i, f in enumerate(fps)], "fp long, id long")
    found = {r["node"]: r["root"] for r in connected_components(near_links(distinct, max_bits)).collect()}
    groups = {}
    for i, f in enumerate(fps):
        groups.setdefault(found.get(int(f), int(f)), []).append(i)
    want = smallest_reachable(fps, max_bits)
    assert sorted(map(tuple, groups.values())) == sorted(tuple(i for i in range(len(fps)) if want[i] == r) for r in set(want))


def test_groups_of_documents(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(5, "a b c d"), (3, "A  b C\td"), (9, None), (8, ""), (7, "x"), (4, long), (6, long + " end"), (3, "A  b C\td"), (None, "only here now"), (None, "a b c d")]
    got = simhash_groups(spark.createDataFrame([(*r, 0) for r in rows], DOCS + ", fingerprint int"))
    found = sorted(((r["doc_id"] or -1, r["component_id"] or -1, r["fingerprint"]) for r in got.collect()))
    assert [f[:2] for f in found] == [(-1, -1), (-1, 3), (3, 3), (3, 3), (4, 4), (5, 3), (6, 4), (7, 7), (8, 8), (9, 8)]
    assert found[-1][2] == "0" * 16 and all(f[2] == f"{f2:016x}" for f, f2 in [(found[7], plain_fingerprint("x"))])
    kept = drop_near_duplicates(spark.createDataFrame([(*r, 0) for r in rows], DOCS + ", component_id int"))
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 3, 4, 7, 8] and kept.columns == ["doc_id", "text", "component_id"]
    assert simhash_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "other words stand here"), (2, "a third text of its own"), (2, "a third text of its own"), (None, "no id at all"), (None, "no id at all"), (None, "a b c d"), (3, "other words stand here")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept) == [(-1, "no id at all"), (1, "a b c d"), (2, "a third text of its own"), (2, "other words stand here")]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    hub = spark.range(1000, 1500).select(F.lit(999).cast("long").alias("a"), F.col("id").alias("b"))
    roots = {r["node"]: r["root"] for r in connected_components(links.unionByName(hub)).collect()}
    assert roots == {i: 0 for i in range(201)} | {i: 999 for i in range(999, 1500)}


def test_window_hashes_depend_on_words_alone():
    tokens = np.array([3, 1, 4, 1, 5, 3, 1, 4], dtype=np.int64)
    h = window_hashes(tokens, 3)
    assert len(h) == 6 and h[0] == h[5] and len(set(h.tolist())) == 5
    assert len(window_hashes(tokens, 9)) == 0


def test_tiles_are_long_disjoint_and_maximal():
    item, text = np.arange(1, 31), np.concatenate([np.arange(16, 31), [0, 0], np.arange(1, 16), np.arange(5, 12)])
    assert sorted(greedy_tiles(item, text, 5)) == [(0, 17, 15), (15, 0, 15)]
    same = np.ones(12, dtype=np.int64)
    assert sum(t[2] for t in greedy_tiles(same, np.ones(40, dtype=np.int64), 5)) == 12


def test_leaks_whole_reordered_and_partial(spark):
    words = [f"w{i}" for i in range(40)]
    item, fill = " ".join(words), " ".join(f"f{i}" for i in range(500))
    docs = [
        (1, f"{fill} {item.upper()}, {fill}"),
        (2, " ".join(words[20:]) + " -- " + " ".join(words[:20]) + "."),
        (3, " ".join(words[:20]) + fill),
        (4, None),
        (5, ""),
        (6, " ".join(words[::2] + words[1::2])),
        (None, item),
        (1, item),
    ]
    bench = spark.createDataFrame([(10, item), (10, item), (11, None), (12, "too short"), (None, "one two three four five six")], "item_id long, text string")
    docs = spark.createDataFrame([(*d, 1.5) for d in docs], DOCS + ", coverage double")
    found = sorted((r["doc_id"] or -1, r["item_id"], r["coverage"], r["stretches"]) for r in find_leaks(docs, bench).collect())
    assert found == [(-1, 10, 1.0, 1), (1, 10, 1.0, 1), (1, 10, 1.0, 1), (2, 10, 1.0, 2)]
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, bench).collect()) == [3, 4, 5, 6]
    assert find_leaks(docs, bench.limit(0)).collect() == [] and find_leaks(docs.limit(0), bench).collect() == []


def test_repeated_words_and_short_items(spark):
    """A made-up text of one word a million times over takes no longer than others; short items are found whole."""
    docs = spark.createDataFrame([(1, "go " * 1_000_000), (2, "here are only, three WORDS more"), (3, "three only words")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "go " * 50), (2, "only three words"), (3, "..."), (4, None)], "item_id int, text string")
    assert {(r.doc_id, r.item_id, r.coverage) for r in find_leaks(docs, items).collect()} == {(1, 1, 1.0), (2, 2, 1.0)}
