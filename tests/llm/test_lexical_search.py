"""Ranked word search against plain scoring of every document."""

import math
import re
from collections import Counter

import numpy as np

from staylens.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, items, best):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id in {i for i, _ in items}:
        asked = {t for i, text in items if i == item_id for t in _terms(text)} & set(holders)
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if c[t])
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, r, s[3], -s[0]) for r, s in enumerate(sorted(scored)[:best], start=1)]
    return sorted(rows, key=repr)


def _search(spark, docs, items, best=10):
    found = ls.search_documents(spark.createDataFrame(docs, "doc_id long, text string, term string"),
                                spark.createDataFrame(items, "item_id int, text string, doc_id int"), best)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=repr)


def test_equals_scoring_every_document(spark):
    random = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(60)] + ["Éa", "ÉA", "x9", "Über"])
    odds = 1 / np.arange(1, len(words) + 1)

    def text(n):
        return " ".join(random.choice(words, n, p=odds / odds.sum()))

    # Odd rows: NULL, empty and long texts, punctuation alone, repeated rows and texts, no id.
    docs = [(i, text(int(random.integers(1, 40)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "?! \n"), (403, text(5000)), (7, docs[7][1]), (404, docs[8][1]), (None, "w50 w51")]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, "unheard-of"), (22, "W50, w51!"), (3, "w55"), (None, "w1")]
    got = _search(spark, [(*d, "x") for d in docs], [(*i, 1) for i in items])
    assert got == _brute_force(docs, items, 10)
    assert all(r[0] not in (20, 21) for r in got)


def test_lists_are_read_until_scores_are_final(monkeypatch):
    monkeypatch.setattr(ls, "FIRST_READ", 1)
    random = np.random.default_rng(6)
    for _ in range(200):
        size, lists, total = 30, [], np.zeros(30, np.int64)
        for _ in range(4):
            places = random.permutation(size)[:random.integers(0, size)].astype(np.int32)
            scores = np.sort(random.integers(1, 6, len(places)))[::-1]
            total[places] += scores
            lists.append((places, scores))
        rank = random.permutation(size)
        found, sums = ls.best_documents(lists, rank, 5)
        expected = sorted(np.flatnonzero(total), key=lambda d: (-total[d], rank[d]))[:5]
        assert found.tolist() == expected and sums.tolist() == total[expected].tolist()


def test_empty_tables(spark):
    assert _search(spark, [], [(1, "a", 1)]) == []
    assert _search(spark, [(1, "a", "")], []) == []
