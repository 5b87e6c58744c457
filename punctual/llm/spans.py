"""Text fingerprints from prefix polynomial hashes.

The code points of a text are the coefficients of a polynomial. Arrays of its prefix
sums, at two values and modulo a prime, give the hash of any span in one step, so spans are compared
without reading them, and the longest stretch that two texts share from given places
on is found by binary search.

A fingerprint samples the hashes of all spans of ``SPAN`` code points: they are dealt
into slots by their value, and each slot keeps one byte of its least hash. Texts agree
in about as many slots as the share of spans they have in common, wherever those
stand. A shorter text is one span. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.llm.tables import stored

#: Code points of a span and slots of a fingerprint, a power of two.
SPAN = 12
SLOTS = 128
#: Prime modulus, whose multiples fold away by shifting, and the two values at which the polynomials are taken.
PRIME = (1 << 31) - 1
BASES = (911382323, 972663749)


def _fold(values: np.ndarray, times: int) -> np.ndarray:
    """Smaller numbers with the same remainder; up to 2**63, two folds leave at most 2**31 + 2."""
    for _ in range(times):
        values = (values & PRIME) + (values >> 31)
    return values


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the powers 0 to ``2**bits - 1``."""
    out = np.ones(1, dtype=np.int64)
    for _ in range(bits):
        out = np.concatenate([out, out * pow(base, len(out), PRIME) % PRIME])
    return out


class PrefixHashes:
    """Hashes of all spans of a text, given as code points."""

    def __init__(self, points: np.ndarray):
        self.size, bits = len(points), max(16, len(points).bit_length())
        values = points.astype(np.int64) + 1
        self.fields = []
        for base in BASES:
            sums = np.zeros(self.size + 1, dtype=np.int64)
            np.cumsum(_fold(values * _powers(base, bits)[: self.size], 1), out=sums[1:])
            self.fields.append((_fold(sums, 2), _powers(pow(base, -1, PRIME), bits)))

    def spans(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` code points, by their start; equal for equal spans of any texts."""
        last = self.size + 1 - size
        first, second = (_fold((sums[size:] - sums[:last]) % PRIME * back[:last], 2) % PRIME for sums, back in self.fields)
        return first << 31 | second

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of one span."""
        return tuple((int(sums[end]) - int(sums[start])) * int(back[start]) % PRIME for sums, back in self.fields)

    def windows(self) -> np.ndarray:
        """Hashes of all spans of ``SPAN`` code points, or of the whole text if it is shorter."""
        return self.spans(min(self.size, SPAN)) if self.size else np.zeros(0, dtype=np.int64)

    def extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points the text from ``start`` and the other from ``other_start`` have in common."""
        same = lambda size: self.span(start, start + size) == other.span(other_start, other_start + size)
        most, high = min(self.size - start, other.size - other_start), 1
        while high <= most and same(high):
            high *= 2
        low, high = high // 2, min(high - 1, most)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if same(middle) else (low, middle - 1)
        return low


def sample(windows: np.ndarray) -> bytes:
    """The fingerprint of a text with these span hashes: a byte per slot, 0 if it has no span."""
    mixed = windows.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    least = np.full(SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, (mixed & np.uint64(SLOTS - 1)).astype(np.int64), mixed)
    filled = least != np.iinfo(np.uint64).max
    return np.where(filled, (least >> np.uint64(7)) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of their spans that two texts have in common, judged by their fingerprints: twice the common ones by those of both."""
    own, other = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    used, same = np.count_nonzero(own | other), np.count_nonzero((own == other) & (own > 0))
    return 2 * same / (used + same) if used else 1.0


class Text:
    """A text with its prefix hashes and fingerprint."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.points = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.hashes = PrefixHashes(self.points)
        self.windows = self.hashes.windows()
        self.fingerprint = sample(self.windows)


def spliced(text: Text, following: Text) -> tuple[str, bytes, int | None]:
    """``text`` with its last third replaced by as much of the start of ``following``, that text's fingerprint, and where the two differ first.

    Spans that lie wholly in one of the two texts have been hashed there already.
    """
    size = len(text.points)
    cut, taken = size - size // 3, min(size // 3, len(following.points))
    edited = text.text[:cut] + following.text[:taken]
    if cut + taken < SPAN:
        windows = Text(edited).windows
    else:
        inside, after = max(cut + 1 - SPAN, 0), max(taken + 1 - SPAN, 0)
        seam = edited[inside : min(cut + SPAN - 1, cut + taken)]
        across = Text(seam).windows if len(seam) >= SPAN else text.windows[:0]
        windows = np.concatenate([text.windows[:inside], across, following.windows[:after]])
    same = cut + min(text.hashes.extension(cut, following.hashes, 0), taken)
    return edited, sample(windows), None if same == size else same


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, first_change long"
)


def _compared(doc_id: int | None, text: Text, following: Text) -> dict:
    edited, its_print, change = spliced(text, following)
    return {
        "doc_id": doc_id,
        "n_chars": len(text.points),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": text.fingerprint.hex(),
        "edited_fingerprint": its_print.hex(),
        "near_edited": likeness(text.fingerprint, its_print),
        "near_next": likeness(text.fingerprint, following.fingerprint),
        "first_change": change,
    }


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts of ``docs(doc_id, text)`` and of what an edit makes of them.

    The edit replaces the last third of a text by as much of the start of the next one,
    in descending order of ``doc_id``; the first follows the last. ``first_change`` is the
    first place where the edit changed something, null if it didn't.

    A null text counts as empty. Null ids come last in the order; repeated rows each
    come back and follow each other. The only row of a table follows itself. An empty
    table gives an empty result.

    Texts are sorted once and compared within their partition. Only the first and the
    last text of each partition are joined to those of its neighbours.
    """
    columns = [f.split(" ")[0] for f in RESULT.split(", ")]
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), F.col("_row")]
    rows = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    schema = pa.schema(
        [(c, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[f.split(" ")[1]]) for c, f in zip(columns, RESULT.split(", "))]
        + [("part", pa.int64()), ("first", pa.string()), ("last", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before = None
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                now = Text(text.as_py())
                out.append({"part": part, "first": now.text} if before is None else _compared(*before, now))
                before = doc_id, now
            yield pa.RecordBatch.from_pylist(out, schema)
        if before is not None:
            yield pa.RecordBatch.from_pylist([{"doc_id": before[0], "part": part, "last": before[1].text}], schema)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                found = _compared(row["doc_id"], Text(row["last"]), Text(row["first"]))
                yield pa.RecordBatch.from_pylist([found], pa.schema([schema.field(c) for c in columns]))

    compared = stored(ordered.mapInArrow(run, f"{RESULT}, part long, first string, last string"), "fingerprints")
    inner = compared.where("part IS NULL").select(*columns)
    ends = compared.where("last IS NOT NULL").select("part", "doc_id", "last")
    # One short row per partition; the texts join afterwards.
    parts = Window.orderBy("part")
    following = ends.select("part").withColumn("next", F.coalesce(F.lead("part").over(parts), F.min("part").over(Window.partitionBy())))
    starts = compared.where("first IS NOT NULL").select(F.col("part").alias("next"), "first")
    return inner.unionAll(ends.join(following, "part").join(starts, "next").select("doc_id", "last", "first").mapInArrow(close, RESULT))
