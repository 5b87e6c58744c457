"""Words of many texts at once, as Arrow dictionaries and numpy codes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled together in one numpy step; bounds the memory of a Python worker.
PIECE_BYTES = 4 << 20


class Words(NamedTuple):
    """Words of several texts: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that ``column`` holds about ``limit`` bytes at most; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words between the characters space and tab to carriage return; A-Z lower-cased. Null texts have none."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    counts = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = flat.filter(full).dictionary_encode()
    return Words(
        counts[offsets - offsets[0]],
        encoded.indices.to_numpy(zero_copy_only=False).astype(np.int32),
        encoded.dictionary,
    )


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` for every ``i``, one after another."""
    lengths = np.asarray(lengths, dtype=np.int64)
    total = int(lengths.sum())
    shift = np.asarray(starts, dtype=np.int64) - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else starts
    return np.repeat(shift, lengths) + np.arange(total, dtype=np.int64)


#: Lower-cases A-Z and blanks every other ASCII character that is neither letter nor digit.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def split_terms(texts: pa.Array) -> Words:
    """Runs of ASCII letters, digits and non-ASCII characters; A-Z lower-cased. Null texts have none."""
    plain = [(t.as_py() or b"").translate(LETTERS) for t in texts.cast(pa.binary())]
    return split_words(pa.array(plain, pa.binary()), lower=False)
