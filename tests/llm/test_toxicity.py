from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from punctual.llm.tokens import split_words
from punctual.llm.toxicity import BUCKETS, THRESHOLD, WINDOW, drop_toxic, score_toxicity, subwords, window_scores, windows

# Stand-ins for insults, made up for the test.
BAD = ["grumblefax", "snorkwit", "blatherhog"]


@pytest.fixture(scope="module")
def corpus(spark, documents):
    rng = random.Random(9)
    syllables = "ka to mi re su no la pe di vo".split()

    def text(bad: bool) -> str:
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 200))]
        for _ in range(bad * (1 + len(words) // 60)):
            words.insert(rng.randrange(len(words)), rng.choice(BAD))
        return " ".join(words)

    rows = [(i, text(i % 6 == 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(900)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    return documents(rows), labels


def test_window_scores_equal_averages_word_by_word():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["ka", "tomire", *BAD], k=n)) for n in (0, 1, WINDOW, WINDOW + 5)]
    odds = np.random.default_rng(3).normal(size=BUCKETS)
    words = split_words(pa.array(texts))
    features = subwords(words.vocabulary)
    worth = {w: np.mean(odds[features[1][features[0] == i]]) for i, w in enumerate(words.vocabulary.to_pylist())}
    expected = []
    for text in texts:
        own = text.split()
        cuts = [own[i : i + WINDOW] for i in range(max(len(own) - WINDOW, 0) + 1)]
        expected += [np.mean([worth[w] for w in cut]) if cut else 0.0 for cut in cuts]
    _, first, end = windows(words.offsets)
    assert window_scores(words, first, end, features, odds) == pytest.approx(expected)


def test_held_out_texts_and_misspellings(documents, corpus):
    docs, labels = corpus
    rows = score_toxicity(docs, docs.where("doc_id % 3 <> 1"), labels).where("doc_id % 3 = 1").collect()
    right = [(r["score"] >= THRESHOLD) == (r["doc_id"] % 6 == 0) for r in rows]
    assert sum(right) > 0.95 * len(right)
    odd = documents([(1, "ka to grumblefaxx mi"), (2, "ka to mi"), (3, None), (4, ""), (None, "snorkwit"), (None, "snorkwit"), (5, "ka to mi " * 20_000 + "snorkwit")])
    score = {(r["doc_id"], r["text"]): r["score"] for r in score_toxicity(odd.withColumn("toxic", F.lit(0)), docs, labels).collect()}
    assert all(0 <= s <= 1 for s in score.values())
    high = {key[0] for key, s in score.items() if s >= THRESHOLD}
    assert high == {1, None, 5}


def test_dropping_and_missing_labels(corpus):
    docs, labels = corpus
    docs = docs.withColumn("_score", F.lit("own"))
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] % 6 for r in kept.collect()} == {1, 2, 3, 4, 5}
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_place_in_the_text_does_not_matter(documents, corpus):
    """Two made-up insults side by side count together wherever they stand."""
    docs, labels = corpus
    texts = [" ".join(["ka"] * n + BAD[:2] + ["ka"] * (3 * WINDOW - n)) for n in range(WINDOW, 2 * WINDOW)]
    scores = [r["score"] for r in score_toxicity(documents([*enumerate(texts)]), docs, labels).collect()]
    assert max(scores) == pytest.approx(min(scores))
