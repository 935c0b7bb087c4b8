"""Hard negatives, ranked search and repeat removal against plain versions.

All rows here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from civitas.llm import negatives, repeats, search

RANDOM = random.Random(11)


def plain_negatives(rows):
    once = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            key = (label, vector)
            once[vec_id] = min(once.get(vec_id, key), key)
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in once.items()}
    out = []
    for anchor in (i for i in whole if i % 3 == 0):
        score = {i: sum(a * b for a, b in zip(whole[anchor][1], v)) for i, (_, v) in whole.items()}
        best = sorted((i for i in whole if i != anchor), key=lambda i: (-score[i], i))
        same = [whole[i][0] == whole[anchor][0] for i in best]
        for positive in [i for i, s in zip(best, same) if s][:5]:
            fitting = [i for i, s in zip(best, same) if not s and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            out += [(anchor, positive, k + 1, i, score[positive], score[i]) for k, i in enumerate(fitting[:3])]
    return sorted(out)


def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 40)
    vectors = [[RANDOM.choice([0.0, 0.25, 0.5, -0.25]) for _ in range(RANDOM.choice([3, 4]))] for _ in range(40)]
    rows = [(i, RANDOM.choice(vectors), RANDOM.randrange(3)) for i in range(150)]
    rows += [rows[3], (6, [1.0, 1.0, 1.0], 0), (None, vectors[0], 1), (300, None, 1), (303, vectors[0], None), (306, [], 1), (309, [1.0, None], 1), (312, [float("nan")], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, score string, rank int")
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, "vec_id % 3 = 0").collect())
    assert got == plain_negatives(rows) and got
    assert negatives.hard_negatives(table.limit(0), "vec_id % 3 = 0").collect() == []


def plain_search(documents, items, keep):
    def words(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    bags = [(i, Counter(words(t))) for i, t in documents if i is not None]
    total, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(w for _, b in bags for w in b)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(words(text))
    out = []
    for item, wanted in terms.items():
        scores = []
        for i, bag in bags:
            factor = 10 + 90 * bag.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * factor)) for w in wanted if w in bag)
            scores += [(-score, i)] if score else []
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:keep])]
    return sorted(out)


@pytest.mark.parametrize("block_words", [500_000, 10])
def test_search_equals_scoring_every_document(spark, monkeypatch, block_words):
    monkeypatch.setattr(search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(search, "PAIRS_AT_ONCE", 20)
    vocabulary = ["the", "The", "lamp", "ß", "É", "x1", "thing", "of", "rare"]
    documents = [(i, " ".join(RANDOM.choices(vocabulary, k=RANDOM.randrange(12)))) for i in range(120)]
    documents += [(500 + i, "the lamp, other words") for i in range(30)] + [(600, None), (601, ""), (602, "%&"), (7, "rare lamp"), (None, "rare"), (603, "lamp " * 30_000)]
    items = [(1, "rare Lamp"), (2, "the of thing x1"), (3, None), (4, ""), (5, "unknown"), (1, "É")]
    texts = spark.createDataFrame([(*d, 3) for d in documents], "doc_id long, text string, score int")
    got = sorted(tuple(r) for r in search.ranked_search(texts, spark.createDataFrame(items, "item_id long, text string"), 7).collect())
    assert got == plain_search(documents, items, 7)
    assert search.ranked_search(texts.limit(0), spark.createDataFrame(items[:1], "item_id long, text string")).collect() == []
    assert search.ranked_search(texts, spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_sorted_suffixes_and_their_common_prefixes():
    for _ in range(50):
        pieces = [bytes(RANDOM.choices(b"ab\x00", k=RANDOM.randint(1, 20))) for _ in range(RANDOM.randint(1, 9))]
        piece, size, common = repeats.sort_suffixes(pieces)
        suffixes = [pieces[i][len(pieces[i]) - n :] for i, n in zip(piece, size)]
        assert suffixes == sorted(suffixes) and len(suffixes) == sum(len(p) + 1 for p in pieces)
        for before, suffix, shared in zip(suffixes, suffixes[1:], common[1:]):
            assert before[:shared] == suffix[:shared] and before[shared : shared + 1] != suffix[shared : shared + 1] or before == suffix and shared == len(suffix)


def plain_removal(documents, length):
    seen, out = set(), []
    for doc_id, text in sorted(documents, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            gone[i : i + length] |= data[i : i + length] in seen
            seen.add(data[i : i + length])
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.append((doc_id, len(data), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return out


@pytest.mark.parametrize("most_pieces", [1000, 4])
def test_repeat_removal_equals_comparing_all_windows(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(repeats, "MOST_PIECES", most_pieces)
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 64)
    passage = "".join(RANDOM.choices("abcdé ", k=60))
    rows = [(i, "".join(RANDOM.choices(["ab", "ba ", "a", "É"], k=RANDOM.randrange(40)))) for i in range(100)]
    rows += [(200 + i, f"{i * 7919}{passage}{i * 31}") for i in range(20)] + [(300, None), (301, ""), (302, "a" * 20_000), (303, "abc" * 50)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_spans int")
    got = sorted((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(table, 15).collect())
    assert got == plain_removal(rows, 15)
    assert repeats.remove_repeats(table.limit(0), 15).collect() == []


def test_equal_rows_keep_the_same_text(spark):
    text = "".join(RANDOM.choices("abcdefgh", k=80))
    table = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id, len(r.kept)) for r in repeats.remove_repeats(table, 15).collect())
    assert got == [(1, 80), (1, 80), (2, 0)]
