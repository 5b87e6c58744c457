"""Remove passages of whole lines that already stand earlier in the corpus.

Documents are sequences of line ids. A suffix array over all of them is built by
distributed prefix doubling: suffixes are named in the order of their first
line, then of their first 2, 4, 8, ... lines, each name coming from two names of
half the length. Suffixes that share a passage stand next to each other, as an
interval with a common prefix at least that long. Such an interval keeps its
first copy, in the order of document ids, and every later one is deleted.

A passage counts from ``min_words`` words on. Every maximal repeated run of lines
of that size is the union of its shortest passages of that size, those counted
from each line on and those counted back from each line, so these decide.
Doubling ends when names cover the longest of them.

Lines are equal if their words are; blank lines inside a deleted passage go with
it. No row is dropped: a text that is all repetition becomes empty. Null texts
stay null, null ids come last in the order, repeated rows count as copies, and
extra columns are kept. An ``n_chars`` column is brought up to date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.tables import free_name, stored, with_row_key
from punctual.session import cut_lineage

MIN_WORDS = 50

LINE_SCHEMA = "row long, doc_id long, line int, at int, digest binary, passages array<struct<lines: int, last: int>>"


def _passages(words: np.ndarray, min_words: int) -> list[list[tuple[int, int]]]:
    """By first line, line counts and last lines of the shortest passages of ``min_words`` words."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    found: list[set[tuple[int, int]]] = [set() for _ in words]
    for first, end in enumerate(ends.tolist()):
        if end <= len(words):
            found[first].add((end - first, end - 1))
    for last, first in enumerate(starts.tolist()):
        if first >= 0:
            found[first].add((last - first + 1, last))
    return [sorted(x) for x in found]


def line_table(docs: DataFrame, key: str, min_words: int) -> DataFrame:
    """A row per line that has words: its number among them, place in the text, digest and the passages that start with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2).cast(pa.binary())):
                lines = [(at, words) for at, line in enumerate((text.as_py() or b"").split(b"\n")) if (words := line.split())]
                if not lines:
                    continue
                passages = _passages(np.array([len(w) for _, w in lines]), min_words)
                for line, ((at, words), own) in enumerate(zip(lines, passages)):
                    spans = [{"lines": n, "last": lines[last][0]} for n, last in own]
                    out.append((row, doc_id, line, at, xxhash.xxh3_128_digest(b" ".join(words)), spans))
            columns = list(zip(*out)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.struct([("lines", pa.int32()), ("last", pa.int32())]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["row", "doc_id", "line", "at", "digest", "passages"])

    return docs.select(key, "doc_id", "text").mapInArrow(run, LINE_SCHEMA)


def _named(suffixes: DataFrame, *prefix: str) -> DataFrame:
    """Gives suffixes that share ``prefix`` a common ``name``, names being in the order of prefixes; drops unique ones.

    A suffix whose prefix is unique can't start a repeated passage.
    """
    shared = suffixes.groupBy(*prefix).count().where("count > 1").drop("count")
    names = cut_lineage(shared.repartitionByRange(*prefix).sortWithinPartitions(*prefix).withColumn("_name", F.monotonically_increasing_id()))
    return cut_lineage(suffixes.join(names, [*prefix]).drop(*prefix).withColumnRenamed("_name", "name"))


def later_copies(lines: DataFrame) -> DataFrame:
    """``(row, at, last)``: passages of the line table whose words already stand earlier."""
    suffixes = _named(lines, "digest")
    size, found = 1, []
    while True:
        there = suffixes.select(F.col("row").alias("_row"), F.col("line").alias("_line"), F.col("name").alias("rest"))
        passages = suffixes.select("row", "doc_id", "line", "at", "name", F.inline("passages")).where(
            (F.col("lines") >= size) & (F.col("lines") < 2 * size)
        )
        passages = passages.join(there, (F.col("row") == F.col("_row")) & (F.col("line") + F.col("lines") - size == F.col("_line")))
        place = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row", "line")
        interval = ["lines", "name", "rest"]
        first = passages.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
        found.append(cut_lineage(passages.join(first, interval).where(place != F.col("first")).select("row", "at", "last")))
        if suffixes.where(F.exists("passages", lambda p: p["lines"] >= 2 * size)).isEmpty():
            break
        longer = suffixes.join(there, (F.col("row") == F.col("_row")) & (F.col("line") + size == F.col("_line")))
        suffixes = _named(longer.drop("_row", "_line"), "name", "rest")
        size *= 2
    copies = found[0]
    for more in found[1:]:
        copies = copies.unionAll(more)
    return copies


def deleted_lines(copies: DataFrame) -> DataFrame:
    """``(row, gone)`` from passages ``(row, at, last)`` that may overlap: for each line up to the last deleted one whether it is deleted."""
    earlier = Window.partitionBy("row").orderBy("at", "last").rowsBetween(Window.unboundedPreceding, -1)
    apart = (
        copies.withColumn("done", F.coalesce(F.max("last").over(earlier), F.lit(-1)))
        .where("last > done")
        .withColumn("first", F.greatest("at", F.col("done") + 1))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last", "done"))).alias("runs"))
    )
    marks = lambda run: F.concat(F.array_repeat(F.lit(False), run["first"] - run["done"] - 1), F.array_repeat(F.lit(True), run["last"] - run["first"] + 1))
    return apart.select("row", F.flatten(F.transform("runs", marks)).alias("gone"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages that repeat an earlier one."""
    key, gone = free_name(docs, "_row"), free_name(docs, "_gone")
    rows = with_row_key(docs, "documents", key)
    lines = stored(line_table(rows, key, min_words), "lines")
    copies = deleted_lines(later_copies(lines)).toDF(key, gone)
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.coalesce(F.get(gone, i), F.lit(False)))
    # Hashing the small side saves sorting, and spilling, the texts.
    cleaned = rows.join(copies.hint("shuffle_hash"), key, "left").withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(gone).isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return cleaned.select(*docs.columns)
