"""Byte-level BPE: texts to token ids and back, in batched numpy merge rounds.

The vocabulary comes from a tokenizer file (JSON of a byte-level BPE). The
symbols of all distinct words of a batch stand in one flat array; each round
finds every word's lowest-rank pair by binary search over the sorted pair keys
and merges it wherever it stands in that word. A null or empty text has no
tokens. Other columns are carried along.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from punctual.llm.tables import free_name
from punctual.llm.tokens import pieces, ragged

#: How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if it prints in Latin-1, else the next one from U+0100."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Merge table and token bytes of one vocabulary, as numpy arrays that travel to the executors."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take neighbouring white space or match single words only are not supported")
        self.size = 1 + max([*ids.values(), *self.added.values()])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], dtype=np.int64)
        by_key = np.argsort(pairs)
        self.keys, self.ranks = pairs[by_key], by_key.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int32)
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        strings = [b""] * self.size
        for token, i in ids.items():
            strings[i] = bytes(letters[c] for c in token)
        for token, i in self.added.items():
            strings[i] = token.encode()
        self.lengths = np.array([len(s) for s in strings], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.bytes = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("splitter", "byte_ranks")}

    @cached_property
    def splitter(self) -> regex.Pattern | None:
        longest_first = sorted(self.added, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def _words(self, text: str) -> list[str]:
        """The text's words; an added token is a word of its own, marked by a leading NUL pair."""
        if not any(token in text for token in self.added):
            return WORDS.findall(text)
        parts = self.splitter.split(text)
        return [w for i, part in enumerate(parts) for w in (["\0\0" + part] if i % 2 else WORDS.findall(part))]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; the number of merges if there is none."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], np.int32(len(self.ranks)))

    @cached_property
    def byte_ranks(self) -> np.ndarray:
        """Merge rank of every pair of single bytes."""
        return self._rank(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)).reshape(256, 256)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each word has."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.byte_ids[data]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        never = np.int32(len(self.ranks))
        rank = np.full(len(symbols), never, dtype=np.int32)
        rank[:-1] = np.where(owner[:-1] == owner[1:], self.byte_ranks[data[:-1], data[1:]], never)
        done_ids, done_owners = [symbols[:0]], [owner[:0]]
        while len(symbols):
            starts = np.concatenate([[True], owner[1:] != owner[:-1]])
            first = np.flatnonzero(starts)
            least = np.minimum.reduceat(rank, first)[np.cumsum(starts) - 1]
            over = least == never
            done_ids.append(symbols[over])
            done_owners.append(owner[over])
            symbols, owner, rank, least = (x[~over] for x in (symbols, owner, rank, least))
            if not len(symbols):
                break
            # Of overlapping pairs, as in a run of one letter, the first, third, ... are merged.
            hit = np.flatnonzero(rank == least)
            run = np.concatenate([[True], np.diff(hit) > 1])
            hit = hit[(hit - hit[run][np.cumsum(run) - 1]) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            hit = hit - np.arange(len(hit))
            changed = np.zeros(len(symbols), dtype=bool)
            changed[hit] = changed[hit[hit > 0] - 1] = True
            rank[changed] = never
            stale = np.flatnonzero(changed[:-1])
            stale = stale[owner[stale] == owner[stale + 1]]
            rank[stale] = self._rank(symbols[stale], symbols[stale + 1])
        ids, owners = np.concatenate(done_ids), np.concatenate(done_owners)
        return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and its offsets by text."""
        words: list[str] = []
        ends = [0]
        for text in texts:
            if text:
                words += self._words(text)
            ends.append(len(words))
        coded = pa.array(words, pa.string()).dictionary_encode()
        vocabulary = coded.dictionary.to_pylist()
        added = np.array([self.added.get(w[2:], -1) if w.startswith("\0\0") else -1 for w in vocabulary], dtype=np.int32)
        ids, counts = self.merge([b"" if a >= 0 else w.encode() for w, a in zip(vocabulary, added)])
        if (added >= 0).any():
            place = np.flatnonzero(added >= 0)
            ids = np.insert(ids, np.concatenate([[0], np.cumsum(counts)])[place], added[place])
            counts[place] = 1
        starts = np.concatenate([[0], np.cumsum(counts)])[:-1]
        codes = coded.indices.to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(counts[codes])])[ends]
        return ids[ragged(starts[codes], counts[codes])], offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of ``ids[offsets[i]:offsets[i + 1]]`` for every ``i``; bytes that aren't UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        data = self.bytes[ragged(self.starts[ids], lengths)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def encode(docs: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the array column ``ids``.

    Null and empty texts have no ids. Repeated rows each come back, and an empty table
    stays empty. If ``docs`` has a column of that name, the new one gets underscores.
    """
    ids = free_name(docs, ids)
    model = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = model.value.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(*found)], [*batch.schema.names, ids])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids in ``ids``; null ids give an empty text. A taken column name gets underscores."""
    text = free_name(docs, text)
    model = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(x or [], dtype=np.int64) for x in batch.column(ids).to_pylist()]
            offsets = np.cumsum([0, *map(len, rows)])
            flat = np.concatenate([*rows, np.zeros(0, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.value.decode(flat, offsets), pa.string())], [*batch.schema.names, text])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())]))


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its token count and SHA-256 digests of the ids and of the text decoded from them.

    Encoding, decoding and hashing share one pass, so ids and texts never leave the worker.
    """
    model = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            ids, offsets = model.value.encode(batch.column("text").to_pylist())
            decoded = model.value.decode(ids, offsets)
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
