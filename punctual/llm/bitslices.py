"""Exact top-k search by inner product on a bit-sliced index.

Vectors are quantised to whole numbers. An index block holds many vectors as bit
slices: one bitmap per attribute and bit, with a place for each vector. Scores
are added up with bitmap arithmetic, for a block of queries at once: every bit of
a query's component selects slices of that attribute, and carry-save adders sum
them into score slices. The best rows are then selected from the most significant
slice downward; rows that tie at the boundary are resolved by their id.

Vectors that are null, empty or hold null or non-finite components take no part.
A vector shorter than another counts as padded with zeros. A row never finds
itself, but finds other rows with its id; each of several query rows with one id
gets its own results. Null ids are candidates that rank last in ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.tables import stored

#: Vectors of an index block and queries compared with it at once; they bound a task's memory.
BLOCK_ROWS = 1 << 15
QUERY_ROWS = 64
#: Query blocks that pass one copy of an index block, which bounds a task's time, and most tasks of a search.
QUERY_BLOCKS = 1 << 10
TASKS = 1 << 14
SCALE = 1024
K = 10

BLOCK = "block long, ids array<long>, asked array<boolean>, components binary"


def quantise(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number components of all usable vectors, padded to one width, and which vectors those are."""
    flat = vectors.flatten().cast(pa.float64())
    bad = pc.invert(pc.fill_null(pc.is_finite(flat), False)).to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    usable = (sizes > 0) & (np.bincount(owner, bad, len(sizes)) == 0)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=np.int64)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    good = usable[owner]
    out[owner[good], place[good]] = np.floor(SCALE * flat.fill_null(0.0).to_numpy(zero_copy_only=False)[good]).astype(np.int64)
    return out[usable], np.flatnonzero(usable)


def build_blocks(vectors: DataFrame) -> DataFrame:
    """``vectors(id, asked, vector)`` as stored blocks of quantised vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                components, usable = quantise(part.column("vector"))
                if len(usable):
                    ids, asked = (part.column(c).take(pa.array(usable)).to_pylist() for c in ("id", "asked"))
                    yield _rows([(number, ids, asked, _pack(components))], BLOCK)
                    number += 1

    return stored(vectors.mapInArrow(run, BLOCK), "vectors")


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_()), "binary": pa.binary()}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _pack(components: np.ndarray) -> bytes:
    """A matrix in the smallest number type that holds it, behind its item size and width."""
    kind = next(t for t in (np.int16, np.int32, np.int64) if np.array_equal(components.astype(t), components))
    return np.array([np.dtype(kind).itemsize, components.shape[1]], dtype=np.int64).tobytes() + components.astype(kind).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    size, width = np.frombuffer(data, dtype=np.int64, count=2)
    return np.frombuffer(data, dtype=f"i{size}", offset=16).reshape(-1, width).astype(np.int64)


def slices(components: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps by attribute and bit of the components less their attribute's minimum, and those minima."""
    least = components.min(axis=0)
    above = (components - least).T
    bits = max(int(above.max(initial=0)).bit_length(), 1)
    planes = np.stack([np.packbits((above >> b & 1).astype(bool), axis=1, bitorder="little") for b in range(bits)], axis=1)
    padded = np.zeros((*planes.shape[:2], -(-planes.shape[2] // 8) * 8), dtype=np.uint8)
    padded[..., : planes.shape[2]] = planes
    return padded.view(np.uint64), least


def add_slices(queries: np.ndarray, planes: np.ndarray) -> list[np.ndarray]:
    """Score slices, lowest first, each with a bitmap per query: the inner products plus a constant of the query.

    A negative component adds the complement of the slices instead, so that only
    sums are needed.
    """
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    sign = np.where(queries < 0, every, np.uint64(0))
    size = np.abs(queries)
    columns: list[list[np.ndarray]] = []

    def put(at: int, bits: np.ndarray) -> None:
        while True:
            while len(columns) <= at:
                columns.append([])
            columns[at].append(bits)
            if len(columns[at]) < 3:
                return
            a, b, c = columns[at]
            half = a ^ b
            columns[at] = [half ^ c]
            at, bits = at + 1, (a & b) | (half & c)

    for attribute in range(queries.shape[1]):
        chosen = [np.where(size[:, attribute] >> b & 1, every, np.uint64(0)) for b in range(int(size[:, attribute].max()).bit_length())]
        for bit, plane in enumerate(planes[attribute]):
            signed = plane ^ sign[:, attribute, None]
            for b, mask in enumerate(chosen):
                put(bit + b, signed & mask[:, None])
    total, carry = [], None
    at = 0
    while at < len(columns) or carry is not None:
        parts = (columns[at] if at < len(columns) else []) + ([] if carry is None else [carry])
        if len(parts) == 3:
            half = parts[0] ^ parts[1]
            value, carry = half ^ parts[2], (parts[0] & parts[1]) | (half & parts[2])
        elif len(parts) == 2:
            value, carry = parts[0] ^ parts[1], parts[0] & parts[1]
        else:
            value, carry = (parts[0] if parts else np.zeros((len(queries), planes.shape[2]), dtype=np.uint64)), None
        total.append(value)
        at += 1
    return total


def select_top(score: list[np.ndarray], open_rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query a bitmap of rows surely among its ``k`` best and one of those that tie for the places left."""
    sure, tied = np.zeros_like(open_rows), open_rows.copy()
    for plane in reversed(score):
        higher = tied & plane
        over = (np.bitwise_count(sure).sum(axis=1) + np.bitwise_count(higher).sum(axis=1) > k)[:, None]
        sure = np.where(over, sure, sure | higher)
        tied = np.where(over, higher, tied & ~plane)
    return sure, tied


def best_rows(
    queries: np.ndarray, components: np.ndarray, planes: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, rows and exact scores of each query's ``k`` best rows of ``components``, whose slices are ``planes``.

    ``own`` is the row a query must not find, or -1.
    """
    width = components.shape[1]
    queries = np.pad(queries[:, :width], ((0, 0), (0, max(width - queries.shape[1], 0))))
    rows = planes.shape[2] * 64
    open_rows = np.arange(rows) < len(components)
    open_rows = np.repeat(open_rows[None], len(queries), axis=0)
    open_rows[np.flatnonzero(own >= 0), own[own >= 0]] = False
    sure, tied = select_top(add_slices(queries, planes), np.packbits(open_rows, axis=1, bitorder="little").view(np.uint64), k)
    unpack = lambda maps: np.unpackbits(maps.view(np.uint8), axis=1, bitorder="little").astype(bool)
    found = unpack(sure)
    left = k - found.sum(axis=1)
    query, row = np.nonzero(unpack(tied) & (left > 0)[:, None])
    order = np.lexsort((ids[row], query))
    query, row = query[order], row[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    found[query[place < left[query]], row[place < left[query]]] = True
    query, row = np.nonzero(found)
    return query, row, np.einsum("ij,ij->i", queries[query], components[row])


def query_blocks(index: DataFrame) -> DataFrame:
    """The query rows of all index blocks, in small blocks with the place each row has in the index."""
    schema = "home long, places array<long>, queries array<long>, asked_components binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, asked, data in zip(*(batch.column(i).to_pylist() for i in range(4))):
                places, components = np.flatnonzero(np.array(asked, dtype=bool)), _unpack(data)
                for part in np.array_split(places, -(-len(places) // QUERY_ROWS)) if len(places) else []:
                    yield _rows([(block, part.tolist(), [ids[i] for i in part], _pack(components[part]))], schema)

    return index.mapInArrow(run, schema)


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """``(query, rank, id, score)``: the ``k`` highest inner products of each query row of ``vectors(id, vector)`` with all other rows.

    Each block of the index is sliced once and all queries stream past it, in small
    blocks; beyond ``QUERY_BLOCKS`` of those another task gets a copy of the index block. A
    meeting gives at most ``k`` rows a query, and the best of all meetings are kept.
    """
    index = build_blocks(vectors.select("id", F.coalesce(is_query, F.lit(False)).alias("asked"), "vector"))
    asked = stored(query_blocks(index).withColumn("team", F.monotonically_increasing_id()), "queries")
    waves = max(-(-asked.count() // QUERY_BLOCKS), 1)
    held = index.select("block", F.explode(F.sequence(F.lit(0), F.lit(waves - 1))).alias("wave"), "ids", "components")
    sent = index.select("block").join(asked.withColumn("wave", F.pmod(F.xxhash64("team"), F.lit(waves)).cast("int")))
    # Four tasks for each copy keep two copies from often sharing one.
    tasks = min(max(4 * waves * index.count(), 1), TASKS)
    meetings = held.unionByName(sent, allowMissingColumns=True).repartition(tasks, "block", "wave")
    schema = "home long, place long, query long, id long, score long"

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            if cell["team"] is None:
                ids, components = cell["ids"], _unpack(cell["components"])
                ranks = np.array([np.iinfo(np.int64).max if i is None else i for i in ids])
                planes, _ = slices(components)
                continue
            places = np.array(cell["places"])
            own = places if cell["home"] == cell["block"] else np.full(len(places), -1)
            query, found, score = best_rows(_unpack(cell["asked_components"]), components, planes, ranks, own, k)
            rows = [(cell["home"], int(places[q]), cell["queries"][q], ids[r], int(s)) for q, r, s in zip(query, found, score)]
            yield _rows(rows, schema)

    best = Window.partitionBy("home", "place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    found = meetings.sortWithinPartitions("block", "wave", F.asc_nulls_first("team")).mapInArrow(meet, schema)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
