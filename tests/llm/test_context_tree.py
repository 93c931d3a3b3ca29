"""Context-tree weighting against a plain recursion over its definition."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnlens.llm.context_tree import DEPTH, score_texts

# Made-up texts: null, empty, repeated, of several scripts, and one of a single long word.
TEXTS = [None, "", "The cat  sat\non the mat", "the cat sat on the mat", "THE CAT ate", "the cat sat on the mat", "çà et là", "日本 cat", "x" * 3000, "a mat the cat sat"]
LEARNT = [True, True, True, True, True, False, True, False, True, False]


def plain_scores():
    """Weigh every context by the sequential rule: half its own estimate, half that of its longer contexts."""
    texts = [b" ".join((t or "").encode().lower().split()) + b"\xff" for t in TEXTS]
    counts = defaultdict(lambda: [0, 0])

    def decisions(text):
        padded = b"\xff" * DEPTH + text
        for at in range(DEPTH, len(padded)):
            for bit in range(8):
                yield padded[at - DEPTH : at], (1 << bit) | padded[at] >> (8 - bit), padded[at] >> (7 - bit) & 1

    for text, learnt in zip(texts, LEARNT):
        for context, node, went in decisions(text) if learnt else ():
            for depth in range(DEPTH + 1):
                counts[context[DEPTH - depth :], node][went] += 1
    longer = defaultdict(list)
    for context, node in counts:
        if context:
            longer[context[1:], node].append((context, node))

    def own(key):
        zeros, ones = counts.get(key, (0, 0))
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    known = {}

    def weighted(key):
        if key not in known:
            rest = sum(weighted(child) for child in longer[key])
            known[key] = own(key) if len(key[0]) == DEPTH else math.log(0.5) + max(own(key), rest) + math.log1p(math.exp(-abs(own(key) - rest)))
        return known[key]

    def chance(context, node, went, depth):
        key = context[DEPTH - depth :], node
        seen = counts.get(key, (0, 0))
        estimate = (seen[went] + 0.5) / (sum(seen) + 1)
        if depth == DEPTH:
            return estimate
        share = math.exp(math.log(0.5) + own(key) - weighted(key))
        return share * estimate + (1 - share) * chance(context, node, went, depth + 1)

    return [sum(math.log10(chance(*decision, 0)) for decision in decisions(text)) for text in texts]


def plain_base():
    tokens = [(t or "").encode().lower().split() + [None] for t in TEXTS]
    c = Counter(token for text, learnt in zip(tokens, LEARNT) if learnt for token in text)
    n = sum(c.values())
    return [(len(text), sum(c[t] > 0 for t in text), n, sum(math.log10((c[t] + 0.5) / (n + 0.5 * (len(c) + 1))) for t in text)) for text in tokens]


@pytest.mark.parametrize("most_carried", [1_000_000, 20])
def test_scores_by_definition(spark, most_carried):
    docs = spark.createDataFrame([(i, t, k, 0.5) for i, (t, k) in enumerate(zip(TEXTS, LEARNT))], "doc_id int, text string, learnt boolean, score double")
    found = score_texts(docs, F.col("learnt"), most_carried).orderBy("doc_id").collect()
    assert [r.score for r in found] == pytest.approx(plain_scores())
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [row[:3] for row in plain_base()]
    assert [r.base_score for r in found] == pytest.approx([row[3] for row in plain_base()])


def test_no_rows_and_nothing_learnt(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    only = score_texts(docs, F.lit(None).cast("boolean")).first()
    assert only.train_tokens == 0 and only.score == pytest.approx(-8 * math.log10(2) * len("some text "))
