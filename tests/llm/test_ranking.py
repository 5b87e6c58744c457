from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from punctual.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def every_score(docs, items, k):
    """Scores all documents for every item and sorts them."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    size, length = len(counts), sum(c.total() for _, c in counts)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, held in counts:
            m, score = 50 + 50 * held.total() * size // length, 0
            for term in set(terms_of(text)) & set(held):
                weight = floor(1000 * log((2 * size + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                score += weight * (10**9 * held[term] // (1000 * held[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("k", [1, 5, 50])
def test_equals_scoring_every_document(spark, documents, k):
    draw = random.Random(k)
    words = [f"w{i}" for i in range(60)] + ["É", "ÉA", "the", "The", "x1"]
    text = lambda n: draw.choice([" ", ", ", "-\n"]).join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(draw.choice([1, 3, 20, 200]))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(40)] + [(500, None), (501, ""), (502, " .,!"), (None, docs[5][1]), docs[7], docs[7]]
    draw.shuffle(docs)
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, "unheard of"), (3, "the x1")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = ranking.rank_documents(documents(docs).repartition(3), asked, k).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(every_score(docs, items, k), key=repr)


def test_items_in_several_blocks(spark, documents, monkeypatch):
    docs = [(i, f"common a{i % 7} b{i % 3}") for i in range(30)]
    items = [(i, f"common a{i} b1") for i in range(7)]
    monkeypatch.setattr(ranking, "ITEM_TERMS", 5)
    got = ranking.rank_documents(documents(docs), spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    assert sorted(map(tuple, got)) == sorted(every_score(docs, items, 4))


def test_empty_tables(spark, documents):
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(documents([]), asked).count() == 0
    assert ranking.rank_documents(documents([(1, "a")]), asked.limit(0)).count() == 0
