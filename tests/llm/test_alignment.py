"""Token alignment against a plain comparison of all byte ranges."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from churnlens.llm.alignment import STRETCHES_KEPT, TEXT_BLOCK, Aligner, Tokenizer, align, alignment_figures, byte_level_bpe, groups_text, piece_bpe, ranks_among
from churnlens.llm.lookup import ITEMS_AT_ONCE, summed

# Made-up texts with special tokens as plain text, odd white space, control characters and other scripts.
TEXTS = [
    None, "", " ", "a ", "  two  spaces \n\n and lines ", "<|endoftext|></s><0x0A>", "it's 's", "½ ² 日本 語 🎈", "é \x00 \x1c \xa0", "▁x ▁",
    "internationalisation of tokenisers", "the same", "the same", "a" * 50_000,
]


def plain(a, b, spell_a, spell_b):
    ends_a, ends_b = (list(accumulate((len(spell[i]) for i in ids), initial=0)) for ids, spell in ((a, spell_a), (b, spell_b)))
    shared = sorted(set(ends_a) & set(ends_b))
    within = [[",".join(str(i) for i, at in zip(ids, ends) if low <= at < high) for ids, ends in ((a, ends_a), (b, ends_b))] for low, high in zip(shared, shared[1:])]
    links = [(i, j) for i in range(len(a)) for j in range(len(b)) if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]]
    return ";".join("|".join(group) for group in within), sorted(links)


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_ranks():
    rng = random.Random(1)
    for _ in range(300):
        short, long = (sorted(rng.sample(range(60), rng.randrange(1, 40))) for _ in range(2))
        assert ranks_among(short, long) == [sum(x < number for x in long) for number in short]


def test_groups_and_links_equal_a_plain_comparison(files):
    a, b = byte_level_bpe(files[0]), piece_bpe(files[1])
    for text in filter(None, TEXTS[:-1]):
        ids = [t.encode([" " + text])[0] for t in (a, b)]
        if b"".join(b.spell[i] for i in ids[1]) == (" " + text).encode():
            found = align(*ids, a.length, b.length)
            links = sorted(zip(*(side.tolist() for side in found.links)))
            assert (groups_text(found, len(a.spell)), links) == plain(*ids, a.spell, b.spell)


def test_byte_level_ids_equal_the_file_s_own_tokenizer(files):
    from tokenizers import Tokenizer

    file = Tokenizer.from_file(files[0])
    file.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert byte_level_bpe(files[0]).encode([" " + text])[0] == file.encode(" " + text, add_special_tokens=False).ids


@pytest.mark.parametrize("most_carried", [1_000_000, 10])
def test_corpus_counts(spark, files, most_carried):
    docs = spark.createDataFrame([(i // 2, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    a, b, links = byte_level_bpe(files[0]), piece_bpe(files[1]), []
    for text in TEXTS:
        ids = [t.encode([" " + text])[0] for t in (a, b)] if text else ([], [])
        kept = text and b"".join(b.spell[i] for i in ids[1]) == (" " + text).encode()
        found = align(*ids, a.length, b.length) if kept else None
        links.append(Counter(zip(found.a[found.links[0]].tolist(), found.b[found.links[1]].tolist())) if kept else Counter())
    total = sum(links, Counter())
    highest = {j: max(n for (_, k), n in total.items() if k == j) for _, j in total}
    expected = Counter((i // 2, sum(c.values()), sum(n * total[pair] for pair, n in c.items()), sum(n for pair, n in c.items() if total[pair] == highest[pair[1]])) for i, c in enumerate(links))
    whole = Counter()
    for i, text in enumerate(TEXTS):
        ids = [t.encode([" " + text])[0] for t in (a, b)] if links[i] else None
        checksum = hashlib.sha256(plain(*ids, a.spell, b.spell)[0].encode()).hexdigest() if ids and len(text) < 1000 else None
        whole[i // 2, checksum] += 1
    found = alignment_figures(docs, *files, most_carried=most_carried).collect()
    assert all(Counter((r.doc_id, r.groups_sha256) for r in found)[key] >= n for key, n in whole.items() if key[1])
    assert Counter((r.doc_id, r.n_links, r.count_sum, r.n_best) for r in found) == expected
    assert {r.groups_sha256 for r in found if r.n_a == 0} == {""}
    assert alignment_figures(docs.limit(0), *files).count() == 0


def test_remembered_links_take_eight_bytes_each():
    letters = Tokenizer(lambda texts: [list(text.encode()) for text in texts], [bytes([i]) for i in range(128)], np.ones(128, dtype=np.int64))
    (parts,) = Aligner(letters, letters).parts(["ab cd"])
    links = b"".join(part.links for part in parts)
    assert len(links) == 8 * len(" ab cd")
    assert np.frombuffer(links, dtype=np.int64).tolist() == [i << 32 | i for i in b" ab cd"]


def test_memory_of_stretches_has_a_bound_after_each_block():
    letters = Tokenizer(lambda texts: [list(text.encode()) for text in texts], [bytes([i]) for i in range(128)], np.ones(128, dtype=np.int64))
    aligner = Aligner(letters, letters)
    for start in range(0, 90_000, 15_000):
        (parts,) = aligner.parts([" ".join(map(str, range(start, start + 15_000)))])
        assert len(parts) == 15_000 and len(aligner.known) <= STRETCHES_KEPT <= 50_000
    assert TEXT_BLOCK <= 1 << 17


def test_long_lists_are_looked_up_in_parts():
    class Even:
        """Counts even items and leaves the odd ones."""

        most = 0

        def sums(self, items, edges):
            self.most = max(self.most, len(items))
            lists = [items[low:high] for low, high in zip(edges, edges[1:])]
            return [np.array([(part % 2 == 0).sum() for part in lists])], pa.array([part[part % 2 == 1] for part in lists], pa.list_(pa.int64()))

    lists, even = [None, [], *([list(range(i, i + 1000)) for i in range(600)]), None, [1, 2, 4]], Even()
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(lists))), pa.array(lists, pa.list_(pa.int64()))], ["id", "items"])
    parts = list(summed(iter([batch, batch.slice(0, 0)]), 1, even, ["id", "items", "n_items", "even"]))
    found = [row for part in parts for row in part.to_pylist()]
    assert [(r["id"], r["n_items"], r["even"]) for r in found] == [(i, len(x or []), sum(k % 2 == 0 for k in x or [])) for i, x in enumerate(lists)]
    assert [r["items"] for r in found] == [[k for k in x or [] if k % 2] for x in lists]
    assert even.most <= ITEMS_AT_ONCE + 1000
