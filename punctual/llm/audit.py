"""What each of several quality filters removes, alone and after the others, in every order.

Every filter has sorted lists of the documents that fail it, one per part of the
corpus and range of row numbers. What a filter removes after others is the difference
between its list and the union of theirs. Lists are merged by galloping: each number of
the shorter one is searched for in the longer. Sizes of differences, added up over
the ranges, answer for all orders, so texts are read once.

Filters:

* ``A`` under 50 words
* ``B`` fewer than 65 distinct words per 100
* ``C`` more than 5 capital letters (A-Z) per 100 code points
* ``D`` any of the characters ``#$%&*|``
* ``E`` the text of a document with a smaller id

A null text is empty, and a null part goes under the empty string. Rows with an id
that is repeated count one by one; they aren't copies of each other, and a null id is
larger than any other. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.tables import join_groups, stored
from punctual.llm.tokens import pieces, split_words

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = r"[#$%&*|]"
#: Row numbers of a posting list, as a power of two; bounds its length.
RANGE_BITS = 16


def text_failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, digest, failed)`` for ``docs(doc_id, part, text)``: a digest of the text and the first four filters that it fails."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = pc.fill_null(batch.column("text").cast(pa.string()), "")
            words = split_words(texts, lower=False)
            n = np.diff(words.offsets)
            own = np.unique(np.repeat(np.arange(len(n)), n) * len(words.vocabulary) + words.codes) // max(len(words.vocabulary), 1)
            distinct = np.bincount(own, minlength=len(n))
            capitals = pc.count_substring_regex(texts, "[A-Z]").to_numpy()
            points = pc.utf8_length(texts).to_numpy()
            fails = [
                n < LEAST_WORDS,
                100 * distinct < LEAST_DISTINCT_PERCENT * n,
                100 * capitals.astype(np.int64) > MOST_CAPITALS_PERCENT * points.astype(np.int64),
                pc.match_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False),
            ]
            letters = [[letter for letter, f in zip(FILTERS, row) if f] for row in zip(*fails)]
            digests = [xxhash.xxh3_128_digest(t.as_buffer() or b"") for t in texts]
            columns = [batch.column("doc_id").cast(pa.int64()), batch.column("part"), pa.array(digests, pa.binary()), pa.array(letters, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "digest", "failed"])

    return docs.select("doc_id", "part", "text").mapInArrow(run, "doc_id long, part string, digest binary, failed array<string>")


def posting_lists(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and range of row numbers the ``size`` and the sorted rows that fail each filter, are of good ``quality`` and are ``toxic``."""
    failures = text_failures(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text"))
    rows = stored(failures.withColumn("row", F.monotonically_increasing_id()), "failures")
    texts = rows.groupBy("digest").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    copied = (F.col("doc_id") > F.col("least")) | (F.col("doc_id").isNull() & F.col("least").isNotNull())
    copies = join_groups(rows, stored(texts.where("copies > 1"), "copies"), "digest", "copies").where(copied)
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")).where("good OR toxic")
    used = rows.select("doc_id", "part", "row").join(marked, "doc_id")
    place = [F.col("part"), F.shiftright("row", RANGE_BITS).alias("block")]
    entries = [
        rows.select(*place, "row", F.explode_outer("failed").alias("list")),
        copies.select(*place, "row", F.lit("E").alias("list")),
        *(used.where(mark).select(*place, "row", F.lit(mark).alias("list")) for mark in ("good", "toxic")),
    ]
    together = entries[0].unionByName(entries[1]).unionByName(entries[2]).unionByName(entries[3])
    listed = lambda name: F.sort_array(F.collect_list(F.when(F.col("list") == name, F.col("row")))).alias(name)
    lists = together.groupBy("part", "block").agg(*map(listed, (*FILTERS, "good", "toxic")))
    sizes = rows.groupBy(*place).agg(F.count("*").alias("size"))
    return stored(sizes.join(lists, ["part", "block"]), "postings")


def found_in(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Which of the sorted numbers ``few`` are in the sorted numbers ``many``."""
    if not len(many):
        return np.zeros(len(few), dtype=bool)
    return many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few


def union(lists: list[np.ndarray]) -> np.ndarray:
    """Sorted numbers of several sorted lists, merged into the longest one after another."""
    merged, *others = sorted(lists, key=len, reverse=True) or [np.zeros(0, dtype=np.int64)]
    for few in others:
        new = few[~found_in(few, merged)]
        merged = np.insert(merged, np.searchsorted(merged, new), new)
    return merged


def difference(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Sorted numbers of ``one`` that aren't in ``other``."""
    if len(one) <= len(other):
        return one[~found_in(one, other)]
    return np.delete(one, np.searchsorted(one, other[found_in(other, one)]))


LOSSES = "part string, size long, filter string, before string, removed long, good_lost long, toxic_lost long"


def filter_losses(postings: DataFrame) -> DataFrame:
    """Per part, filter and set of filters applied ``before`` it: documents that it removes, and the good and toxic ones of them."""
    before = [(f, "".join(g for i, g in enumerate(FILTERS) if subset >> i & 1)) for subset in range(1 << len(FILTERS)) for f in FILTERS]
    before = [(f, others) for f, others in before if f not in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lists = {name: row[name].values.to_numpy() for name in (*FILTERS, "good", "toxic")}
                unions = {others: union([lists[f] for f in others]) for others in {o for _, o in before}}
                out = []
                for letter, others in before:
                    gone = difference(lists[letter], unions[others])
                    lost = [int(found_in(lists[mark], gone).sum()) for mark in ("good", "toxic")]
                    out.append((row["part"].as_py(), row["size"].as_py(), letter, others, len(gone), *lost))
                names = [field.split(" ")[0] for field in LOSSES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names)

    sums = [F.sum(c).alias(c) for c in ("size", "removed", "good_lost", "toxic_lost")]
    return postings.mapInArrow(run, LOSSES).groupBy("part", "filter", "before").agg(*sums)


REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each ``source`` of ``docs``, order of the filters and step: what stays, and what the step's filter removes.

    ``redundant`` counts its failures that were removed before, ``unique_fails`` those
    that fail no other filter, and ``shapley`` its removals over all orders.
    ``labels(doc_id, quality, toxic)`` tells good and toxic documents.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    names = [field.split(" ")[0] for field in REPORT.split(", ")]

    def report(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        losses = {(r["filter"], r["before"]): (r["removed"], r["good_lost"], r["toxic_lost"]) for r in rows}
        at = lambda order, step: losses[order[step], "".join(sorted(order[:step]))]
        shapley = {f: sum(at(order, order.index(f))[0] for order in orders) for f in FILTERS}
        out = []
        for order in orders:
            kept = rows[0]["size"]
            for step, letter in enumerate(order):
                removed, good, toxic = at(order, step)
                kept -= removed
                alone = losses[letter, FILTERS.replace(letter, "")][0]
                out.append((rows[0]["part"], order, step + 1, kept, removed, losses[letter, ""][0] - removed, alone, good, toxic, shapley[letter]))
        return pa.table([pa.array(column, pa.int32() if name == "step" else None) for name, column in zip(names, zip(*out))], names=names)

    return filter_losses(posting_lists(docs, labels)).groupBy("part").applyInArrow(report, REPORT)
