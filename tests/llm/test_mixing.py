from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from punctual.llm.mixing import mix, source_targets, with_copies


def shares(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    """Targets by repeated sharing of what exceeds a source's limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, rest = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        unit = rest / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_sources}
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]
        open_sources -= full
    return target


def test_targets_equal_repeated_sharing(documents):
    words = {"a": 900, "b": 3, "c": 40, "Z": 5, "é": 1, None: 60, "empty": 0}
    docs = documents([(i, "w " * n, s) for i, (s, n) in enumerate(words.items())])
    got = {r["source"]: r["target"] for r in source_targets(docs).collect()}
    assert got == pytest.approx(shares(words))
    assert sum(got.values()) == pytest.approx(sum(words.values()))


def test_mix_comes_near_the_targets_and_repeats_exactly(documents):
    docs = documents([(i, "w " * (1 + i % 7), "abc"[i % 20 // 9]) for i in range(6000)])
    plan = with_copies(docs, "copies")
    by_source = plan.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " ")) * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    for row in by_source.collect():
        assert row["taken"] == pytest.approx(row["target"], rel=0.05)
    assert plan.agg(F.max("copies")).first()[0] <= 3
    first, again = (Counter(r["doc_id"] for r in mix(docs).collect()) for _ in range(2))
    assert first == again == {r["doc_id"]: r["copies"] for r in plan.collect() if r["copies"]}


def test_odd_rows_and_extra_columns(documents):
    docs = documents([(None, "a b", "x"), (1, None, "x"), (1, "", None), (2, "a b", None), (2, "a b", None)])
    docs = docs.withColumn("_target", F.lit("own")).withColumn("place", F.lit(1))
    assert mix(docs).columns == docs.columns
    plan = defaultdict(list)
    for r in with_copies(docs, "copies").collect():
        plan[r["doc_id"]].append(r["copies"])
    assert len(set(plan[2])) == 1 and len(plan[2]) == 2
    assert mix(docs.limit(0)).count() == 0
