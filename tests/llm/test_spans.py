from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from punctual.llm import spans


def points(text):
    return np.array([ord(c) for c in text], dtype=np.int64)


def test_span_hashes_are_equal_where_spans_are():
    draw = random.Random(1)
    a, b = ("".join(draw.choices("abé", k=40)) for _ in range(2))
    first, second = spans.PrefixHashes(points(a)), spans.PrefixHashes(points(b))
    for size in (1, 2, 5):
        for i, own in enumerate(first.spans(size)):
            same = (own == second.spans(size)).tolist()
            assert same == [a[i : i + size] == b[j : j + size] for j in range(len(b) - size + 1)]
            assert same == [first.span(i, i + size) == second.span(j, j + size) for j in range(len(b) - size + 1)]


def test_longest_common_extension():
    draw = random.Random(2)
    a, b = ("".join(draw.choices("ab", [9, 1], k=60)) for _ in range(2))
    first, second = spans.PrefixHashes(points(a)), spans.PrefixHashes(points(b))
    for i in range(0, 61, 4):
        for j in range(0, 61, 3):
            shared = next((n for n, (x, y) in enumerate(zip(a[i:], b[j:])) if x != y), min(60 - i, 60 - j))
            assert first.extension(i, second, j) == shared


@pytest.mark.parametrize("size", [0, 1, 2, 3, 11, 12, 13, 17, 18, 40, 300])
@pytest.mark.parametrize("other", [0, 1, 5, 12, 100])
def test_fingerprint_of_an_edited_text_is_that_of_the_text_itself(size, other):
    draw = random.Random(size * 1000 + other)
    a, b = ("".join(draw.choices("abcdefgé😀", k=n)) for n in (size, other))
    edited, found, change = spans.spliced(spans.Text(a), spans.Text(b))
    assert edited == a[: size - size // 3] + b[: size // 3]
    assert found == spans.Text(edited).fingerprint
    shared = next((i for i, (x, y) in enumerate(zip(a, edited)) if x != y), min(len(a), len(edited)))
    assert change == (None if a == edited else shared)


def test_likeness_follows_the_common_part():
    draw = random.Random(3)
    text = "".join(draw.choices("abcdefgh ", k=3000))
    new = "".join(draw.choices("abcdefgh ", k=3000))
    likeness = lambda other: spans.likeness(spans.Text(text).fingerprint, spans.Text(other).fingerprint)
    assert likeness(text) == 1
    assert likeness("x" * 100 + text) > 0.85
    assert abs(likeness(text[:2000] + new[:1000]) - 2 / 3) < 0.15
    assert likeness(new) < 0.1
    assert spans.likeness(spans.Text("").fingerprint, spans.Text(None).fingerprint) == 1
    assert likeness("") == 0


@pytest.mark.parametrize("rows", [0, 1, 60])
def test_every_text_meets_the_next(spark, documents, rows):
    draw = random.Random(rows)
    docs = [(i * 3, "".join(draw.choices("abc dé", k=draw.choice([0, 2, 30, 90])))) for i in range(rows)]
    docs += [(None, "without id"), (1000, None)] if rows > 1 else []
    shuffled = draw.sample(docs, len(docs))
    got = {r["doc_id"]: r for r in spans.compare_with_next(documents(shuffled).repartition(5)).collect()}
    ordered = sorted(docs, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(got) == len(docs)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after, row = text or "", after or "", got[doc_id]
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert bytes.fromhex(row["fingerprint"]) == spans.Text(text).fingerprint
        assert row["near_next"] == spans.likeness(spans.Text(text).fingerprint, spans.Text(after).fingerprint)


def test_repeated_rows_follow_each_other(spark, documents):
    got = spans.compare_with_next(documents([(1, "the same text"), (1, "the same text"), (0, "another text")])).collect()
    assert sorted((r["doc_id"], r["near_next"] == 1) for r in got) == [(0, False), (1, False), (1, True)]
