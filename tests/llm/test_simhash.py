from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from punctual.llm.components import connected_components
from punctual.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_groups, keys, near_duplicate_groups


def groups(nodes, linked) -> dict:
    """Smallest node reachable from each, by plain search."""
    root = {}
    for n in sorted(nodes):
        if n in root:
            continue
        root[n], todo = n, [n]
        while todo:
            x = todo.pop()
            for y in nodes:
                if y not in root and linked(x, y):
                    root[y] = n
                    todo.append(y)
    return root


def test_every_word_pair_within_two_bits_shares_a_key():
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    for x in base:
        near = np.array([x] + [x ^ (1 << a) ^ (1 << b if b != a else 0) for a in range(64) for b in range(a, 64)], dtype=np.uint64)
        found = keys(near)
        assert np.isin(found, found[0]).any(axis=1).all()


def test_fingerprint_takes_the_majority_of_shingle_hashes(spark):
    text = "The cat sat on the mat and THE CAT sat\ton the hat"
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashed = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()
    bits = sum(1 << b for b in range(64) if 2 * sum(h[0] >> b & 1 for h in hashed) > len(hashed))
    assert fingerprint(text.encode()) == bits
    assert fingerprint(b" \n ") == 0 != fingerprint(b"one")


def test_groups_equal_brute_force(spark):
    rng = random.Random(11)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):
        x = rng.choice(prints[:70] if rng.random() < 0.5 else prints)
        prints.append(x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints += prints[:30]
    signed = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(prints)]
    root = groups(set(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for i, x in enumerate(prints):
        least.setdefault(root[x], i)
    got = fingerprint_groups(spark.createDataFrame(signed, "doc_id long, fingerprint long"))
    assert {r["fingerprint"] % (1 << 64): r["component_id"] for r in got.collect()} == {x: least[root[x]] for x in prints}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 300), (300, 400)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == {i: 0 for i in range(201)} | {i: 300 for i in (300, 400, 500)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows(documents):
    docs = documents([(3, "a b c d"), (2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "x y"), (None, "x  y"), (7, None), (6, ""), (9, "q " * 30_000)])
    docs = docs.withColumn("_row", F.lit("extra"))
    got = near_duplicate_groups(docs)
    assert got.count() == docs.count()
    assert {(r["doc_id"], r["component_id"]) for r in got.collect()} == {(3, 2), (2, 2), (None, 2), (None, None), (7, 6), (6, 6), (9, 9)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "6", "9", "None"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
