"""The churn forest: its splits against brute force, and that it depends on the rows alone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import churn_model as CM
from churnlens.operators.forest import BinnedRows, best_splits, blocks_of, feature_cuts, open_ends


def _gini(a, b):
    return 2 * a * b / (a + b) if a + b else 0.0


def test_best_split_against_brute_force():
    counts = np.random.default_rng(3).integers(0, 6, (20, 3, 5, 2))
    counts[:, 1:, -1] += counts[:, :1].sum(axis=2) + 9 - counts[:, 1:].sum(axis=2)  # all features count the same rows
    counts[:, :1, -1] += 9
    weights = np.array([0.7, 1.9])
    place, cut, sides = best_splits(counts, weights, 5)
    for node, rows in enumerate(counts):
        found = {}
        for feature in range(3):
            for last in range(5):
                left, right = rows[feature, : last + 1].sum(axis=0), rows[feature, last + 1 :].sum(axis=0)
                if min(left.sum(), right.sum()) >= 5:
                    found[feature, last] = _gini(*(left * weights)) + _gini(*(right * weights))
        assert place[node] >= 0 and np.isclose(found[place[node], cut[node]], min(found.values()))
        assert (sides[node].sum(axis=0) == rows[0].sum(axis=0)).all()


def test_cuts_of_few_and_of_many_values(spark):
    rows = spark.range(10_000).select((F.col("id") % 3).cast("double").alias("few"), F.col("id").cast("double").alias("many"))
    few, many = feature_cuts(rows, ["few", "many"], 32)
    assert few.tolist() == [0, 1] and len(many) == 31
    assert np.allclose(many, np.arange(1, 32) * 10_000 / 32, rtol=0.01)


def test_scores_do_not_depend_on_how_the_work_is_spread(spark):
    figures = [F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)).cast("double").alias(c) for k, c in enumerate(CM.MODEL_FEATURES)]
    rows = spark.range(600).select(F.col("id").cast("string").alias("customer_id"), *figures)
    frame = rows.withColumn("label", (F.col(CM.MODEL_FEATURES[2]) > 600).cast("double"))

    def scores(partitions):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            scored = CM.score_frame(*CM.fit_forest(frame, CM.ForestParams(num_trees=10, max_depth=4)), frame)
            return {r.customer_id: (r.label, r.churn_probability) for r in scored.collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)

    found = scores("8")
    assert scores("3") == found
    assert np.mean([(p > 0.5) == label for label, p in found.values()]) > 0.95


@pytest.mark.parametrize("features", [1, 4, 7])
def test_rows_reach_the_nodes_of_a_plain_walk(features):
    random = np.random.default_rng(features)
    found = random.integers(0, 32, (features, 300)).astype(np.uint8)
    feature, cut = random.integers(0, features, (2, 1023)).astype(np.uint8), random.integers(0, 32, (2, 1023)).astype(np.uint8)
    rows, some = BinnedRows(found, 32), np.flatnonzero(random.integers(0, 2, 300))
    for level in range(11):
        ends = open_ends(feature, cut, 1 << level, features, 32)
        for tree in range(2):
            expected = []
            for row in found.T:
                node = 0
                for _ in range(level):
                    node = 2 * node + 1 + (row[feature[tree, node]] > cut[tree, node])
                expected.append(node - (1 << level) + 1)
            assert rows.reached(feature[tree], cut[tree], ends[tree], 1 << level).tolist() == expected
            assert rows.reached(feature[tree], cut[tree], ends[tree], 1 << level, some).tolist() == [expected[i] for i in some]


def test_levels_read_blocks_of_rows(spark):
    rows = spark.range(0, 50_000, 1, 2).select(F.xxhash64("id").alias("key"), (F.col("id") % 2).cast("int").alias("label"), (F.col("id") % 7).cast("double").alias("x"))
    blocks = blocks_of(rows, ["x"], [np.arange(6.0)]).collect()
    assert len(blocks) <= 6 and sum(len(b["classes"]) for b in blocks) == 50_000
    found = {(k, c, x) for b in blocks for k, c, x in zip(np.frombuffer(b["keys"], dtype=np.int64).tolist(), b["classes"], b["bins"])}
    assert found == {(r.key, r.label, int(r.x)) for r in rows.collect()}
