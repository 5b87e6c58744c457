from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctual.llm import maxent
from punctual.llm.maxent import BUCKETS, MEMBERS, UNITS, Contexts, score_texts


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_gradient_equals_differences():
    rng = np.random.default_rng(1)
    context = Contexts(rng.integers(0, UNITS, 300), 0)
    weights = rng.normal(0, 0.3, (BUCKETS, MEMBERS))
    gradient = context.gradient(weights)
    for at in zip(*np.nonzero(np.abs(gradient) > np.quantile(np.abs(gradient), 0.9999))):
        moved = [weights.copy(), weights.copy()]
        moved[0][at] += 1e-4
        moved[1][at] -= 1e-4
        slope = (context.log_chances(moved[0]).mean() - context.log_chances(moved[1]).mean()) / 2e-4
        assert slope == pytest.approx(gradient[at], rel=1e-3)


def test_unit_chances_add_up_to_one():
    weights = np.random.default_rng(2).normal(0, 0.3, (BUCKETS, MEMBERS))
    chances = [math.exp(Contexts(np.array([5, 9, u]), 0).log_chances(weights)[2]) for u in range(UNITS)]
    assert sum(chances) == pytest.approx(1)


def test_counts_base_and_held_out_gain(documents, monkeypatch):
    monkeypatch.setattr(maxent, "STEP_TOKENS", 500)
    rng = random.Random(6)
    order = {w: rng.sample("the of and to in it was on".split(), 2) for w in "the of and to in it was on".split()}
    texts = []
    for _ in range(400):
        words = [rng.choice(list(order))]
        while len(words) < 30:
            words.append(rng.choice(order[words[-1]]))
        texts.append(" ".join(words) + f" rare{rng.randrange(500)}")
    texts += [None, "", "THE é \x0b unseen", "the " * 30_000]
    docs = documents([*enumerate(texts), (None, "the of"), (None, "the of")]).withColumn("part", F.lit(1))
    rows = score_texts(docs, F.col("doc_id") % 5 == 2).collect()
    assert len(rows) == len(texts) + 2
    counts = Counter(t for i, text in [*enumerate(texts), (1, "the of"), (1, "the of")] if i % 5 != 2 for t in tokens(text))
    total = sum(counts.values())
    for r in rows:
        own = tokens("the of" if r["doc_id"] is None else texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert len(held) == 80 and sum(r["score"] for r in held) > 0.75 * sum(r["base_score"] for r in held)
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_unseen_words_stay_unknown_among_many_others(documents):
    rows = [(0, " ".join(f"seen{i}" for i in range(20_000))), (1, " ".join(f"new{i}" for i in range(20_000)))]
    scores = {r["doc_id"]: r for r in score_texts(documents(rows), F.col("doc_id") == 1).collect()}
    assert [scores[i]["n_known"] for i in (0, 1)] == [20_001, 1]
    assert scores[0]["base_score"] == pytest.approx(20_001 * math.log10(2 / 40_003))
    assert scores[1]["base_score"] == pytest.approx(20_000 * math.log10(1 / 40_003) + math.log10(2 / 40_003))


def test_order_of_rare_words_counts(documents):
    """Made-up words that all end alike and are too many to be units of their own."""
    rng = random.Random(4)
    partner = {f"w{i}xy": f"v{i}xy" for i in range(150)}
    texts = [" ".join(f"{w} {partner[w]}" for w in rng.sample(list(partner), 40)) for _ in range(400)]
    words = list(partner)[:20]
    texts += [" ".join(f"{w} {partner[w]}" for w in words), " ".join(f"{w} {partner[v]}" for w, v in zip(words, words[1:] + words[:1]))]
    scores = {r["doc_id"]: r for r in score_texts(documents([*enumerate(texts)]), F.col("doc_id") >= 400).collect()}
    assert scores[400]["base_score"] == pytest.approx(scores[401]["base_score"])
    assert scores[400]["score"] > scores[401]["score"] + 20


def test_refined_chances_add_up_to_one_and_leave_the_text_out():
    words = ["a", "b", "c", "\n"]
    codes, offsets = np.array([0, 1, 2, 0, 1, 3, 0, 1, 0, 3]), np.array([0, 6, 10])
    seen = maxent.Ngrams(codes, offsets, [False, False], words)
    counts = dict(zip(seen.keys.tolist(), seen.counts()))
    chances = []
    for held_out, word in [(True, w) for w in range(4)] + [(False, 2)]:
        text = np.array([0, 1, word, 3][: 3 if word == 3 else 4])
        ngrams = maxent.Ngrams(text, np.array([0, len(text)]), [held_out], words)
        found = np.array([counts.get(k, 0) for k in ngrams.keys.tolist()])
        evidence = ngrams.evidence(ngrams.others(found))
        chances.append(maxent.refine(np.full(len(text), 0.25), evidence, maxent.start_mixing())[0][2])
    assert sum(chances[:4]) == pytest.approx(1)
    assert chances[4] < chances[2]


def test_mixing_gradient_equals_differences_and_steps_gain():
    rng = np.random.default_rng(3)
    among = [rng.integers(0, 50, 200) for _ in range(3)]
    evidence = [(np.minimum(rng.integers(0, 30, 200), n), n) for n in among]
    chances, mixing = rng.uniform(0.01, 0.2, 200), rng.normal(1, 1, (3, maxent.LEVELS))
    mean = lambda own: np.log(maxent.refine(chances, evidence, own)[0]).mean()
    gradient = maxent.refine(chances, evidence, mixing)[1]
    for at in np.ndindex(3, 8):
        step = np.zeros(mixing.shape)
        step[at] = 1e-4
        assert (mean(mixing + step) - mean(mixing - step)) / 2e-4 == pytest.approx(gradient[at], rel=1e-3, abs=1e-9)
    assert mean(maxent.tune(chances, evidence, mixing)) > mean(mixing)


def test_distinct_equals_unique():
    rng = np.random.default_rng(5)
    for bits, size in ((0, 0), (1, 1), (12, 5000), (40, 5000), (64, 5000)):
        values = rng.integers(0, 1 << bits, size, dtype=np.uint64, endpoint=False) if bits < 64 else rng.integers(0, 2**64 - 1, size, dtype=np.uint64)
        for got, expected in zip(maxent.distinct(values, bits), np.unique(values, return_inverse=True)):
            assert np.array_equal(got, expected)


def test_worth_of_counts_is_learned_from_all_training_texts(spark, documents, monkeypatch):
    """Every training token is used once for it, also when the texts are encoded in many rows."""
    used, tune = spark.sparkContext.accumulator(0), maxent.tune

    def counted(chances, *rest):
        used.add(len(chances))
        return tune(chances, *rest)

    monkeypatch.setattr(maxent, "tune", counted)
    docs = documents([(i, f"a b c{i}") for i in range(90)]).repartition(30)
    maxent.score_texts(docs, F.col("doc_id") < 10)
    assert used.value == 80 * 4


def test_score_equals_a_word_by_word_model(spark, documents, monkeypatch):
    """Without trained features every unit is equally likely, so the score can be worked out from counts by hand."""
    monkeypatch.setattr(maxent, "ROUNDS", 0)
    monkeypatch.setattr(maxent, "train", lambda *_: np.zeros((BUCKETS, MEMBERS), dtype=np.float32))
    monkeypatch.setattr(maxent, "tune", lambda chances, evidence, mixing: mixing)
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(90)], [1 / (i + 1) for i in range(90)], k=30)) for _ in range(80)]
    rows = {r["doc_id"]: r for r in score_texts(documents([*enumerate(texts)]).repartition(3), F.col("doc_id") >= 70).collect()}
    learned = [tokens(t) for t in texts[:70]]
    words = Counter(w for t in learned for w in t)
    before = lambda t, i: (["\n", "\n", *t][i], ["\n", "\n", *t][i + 1])
    pairs, skips, triples, others = (Counter(key(t, i) for t in learned for i in range(len(t))) for key in (
        lambda t, i: (before(t, i)[1], t[i]), lambda t, i: (before(t, i)[0], t[i]), lambda t, i: (*before(t, i), t[i]), lambda t, i: before(t, i)[0]))
    frequent = [w for w, _ in sorted(words.items(), key=lambda x: (-x[1], int(maxent.hashes_of([x[0]])[0]))) if w != "\n"][:63]
    unit = lambda w: w if w in frequent or w == "\n" else int(maxent.shared_units([w])[0])
    sizes = Counter()
    for w, n in words.items():
        sizes[unit(w)] += n + 1
    for doc_id in range(70, 80):
        text, total = tokens(texts[doc_id]), 0.0
        for i, w in enumerate(text):
            other, last = before(text, i)
            chance = (words[w] + 1) / (sizes[unit(w)] + 1) / UNITS
            both = words["\n"] if i == 0 else pairs[other, last]
            for seen, among, prior in ((skips[other, w], others[other], 3000), (pairs[last, w], words[last], 1000), (triples[other, last, w], both, 30)):
                chance = (seen + prior * chance) / (among + prior)
            total += math.log10(chance)
        assert rows[doc_id]["score"] == pytest.approx(total)
