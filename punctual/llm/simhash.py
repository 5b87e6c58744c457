"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits, each set if more than half of the hashes of the
text's word shingles have it set. Two fingerprints are linked if they differ in
at most two bits; documents that are linked, directly or through others, form a
group. To find partners without comparing all pairs, the fingerprint is cut into
three segments. Two differing bits leave one segment intact and, counting round
from it, some intact segment is followed by one with at most one error. That
next segment is decoded to the codewords of the binary Golay code nearby, so one
error still gives a common codeword. Intact segment and codeword index together
are the key on which fingerprints meet; every meeting is then verified bit by
bit.

A null text counts as empty; texts without words have fingerprint zero and are
grouped like any other. Rows with a null id get a fingerprint and take the id of
their group, null only if no row of it has one. Repeated rows each come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.llm.components import connected_components
from punctual.llm.tables import free_name, join_groups, stored, with_row_key
from punctual.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2

#: Start and width of the three fingerprint segments; each fits a 23-bit Golay word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the [23, 12] binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101


def fingerprint(text: bytes) -> int:
    """SimHash of the text's shingles (XXH64, seed 42), as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    joined, size = b" ".join(words), min(SHINGLE_WORDS, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, ends[size - 1 :])], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a (signed) long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"") for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator polynomial; 0 for codewords."""
    rest = np.array(words, dtype=np.int64)
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


@cache
def nearby() -> np.ndarray:
    """By syndrome, the error patterns that lead to nearby codewords (6 columns, the first repeated if there are fewer).

    The code is perfect: each word has exactly one codeword within 3 bits. If it
    is 3 bits away, a word one bit further may be nearer to another codeword, so
    the five codewords at 4 bits belong to the key set as well.
    """
    table = np.zeros((2048, 6), dtype=np.int64)
    patterns = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)]
    leader = np.zeros(2048, dtype=np.int64)
    leader[syndrome(patterns)] = patterns
    for s in range(2048):
        word = int(leader[s])
        flipped = word ^ (1 << np.arange(23))
        others = set((word ^ flipped ^ leader[syndrome(flipped)]).tolist()) - {word}
        table[s] = ([word, *sorted(others)] + [word] * 5)[:6]
    return table


def keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of unsigned fingerprints, one row each: 18 keys, some of them equal."""
    parts = [(fingerprints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64) for start, width in SEGMENTS]
    out = []
    for i, intact in enumerate(parts):
        fuzzy = parts[(i + 1) % 3]
        index = (fuzzy[:, None] ^ nearby()[syndrome(fuzzy)]) >> 11
        out.append(i << 40 | intact[:, None] << 12 | index)
    return np.hstack(out)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints at most two bits apart.

    ``distinct`` holds each ``fingerprint`` once. Where two meet on a key they are
    compared. Where more meet, they are not paired: each goes to itself and its
    64 one-bit neighbours, and those that arrive at the same place, which are the
    ones at most two bits apart, are linked to the smallest of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            rows = np.sort(keys(own.view(np.uint64)), axis=1)
            new = np.hstack([np.ones((len(rows), 1), dtype=bool), rows[:, 1:] != rows[:, :-1]])
            yield pa.RecordBatch.from_arrays([pa.array(rows[new]), pa.array(np.repeat(own, new.sum(axis=1)))], ["key", "fingerprint"])

    keyed = distinct.select("fingerprint").mapInArrow(run, "key long, fingerprint long")
    met = cut_lineage(
        keyed.groupBy("key")
        .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.count("*").alias("n"))
        .where("n > 1")
    )
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = met.where((F.col("n") == 2) & (apart <= MAX_BITS)).select("a", "b")
    crowd = keyed.join(met.where("n > 2"), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(*[F.lit(x).cast("long") for x in (0, -(1 << 63), *(1 << b for b in range(63)))])
    places = crowd.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place")
    )
    hubs = places.groupBy("place").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a <> b")
    stars = places.join(hubs.select("place", "a"), "place").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b"))
    return pairs.unionAll(stars)


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """Group of every fingerprint: ``(fingerprint, copies, component, component_id)``, with its rows, the smallest fingerprint and ``doc_id`` in it."""
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")))
    linked = connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    linked = cut_lineage(linked.join(distinct.drop("copies"), "fingerprint"))
    roots = linked.groupBy("component").agg(F.min("least").alias("root"))
    return distinct.join(linked.join(roots, "component").drop("least"), "fingerprint", "left").select(
        "fingerprint",
        "copies",
        F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("root", "least").alias("component_id"),
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``."""
    prints = stored(with_fingerprint(docs.select("doc_id", "text")).drop("text"), "fingerprints")
    groups = cut_lineage(fingerprint_groups(prints).drop("component"))
    return join_groups(prints, groups, "fingerprint", "copies").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, the first of them if several rows have it."""
    key, mark = free_name(docs, "_row"), free_name(docs, "_fingerprint")
    rows = with_row_key(with_fingerprint(docs, mark), "documents", key)
    prints = rows.select("doc_id", F.col(mark).alias("fingerprint"), F.col(key).alias("row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")).alias("first")
    # One row for each fingerprint meets its group, however many copies a text has.
    kept = prints.groupBy("fingerprint").agg(first).join(fingerprint_groups(prints), "fingerprint")
    kept = kept.groupBy("component").agg(F.min("first").alias("first"))
    # Hashing the small side saves sorting, and spilling, the texts.
    return rows.join(kept.select(F.col("first.row").alias(key)).hint("shuffle_hash"), key, "left_semi").select(*docs.columns)
