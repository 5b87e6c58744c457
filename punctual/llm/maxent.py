"""Language-model scores of texts from a hashed maximum-entropy model.

The next word is first predicted in three factors: its class given the words
before it, its unit in that class, and the word in its unit. The most frequent words
are units of their own; all others share units by their last two letters. Class and
unit come from softmax models over hashed n-gram and skip features, trained by
gradient steps that every partition takes on its own texts and that are averaged
after each round. The word in its unit comes from counts over all training texts,
with one count added to each word and one kept for unseen ones.

Counts of whole words in their order then refine this: of the word with the one two
before it, with the one before it, and with both. Each count is mixed with the
prediction so far. How much that weighs is learned by gradient steps as well, by how
often the words before were seen. The counts cover every distinct n-gram of the
training texts. A text that was learned from is left out of the counts it is scored
by, so that it isn't likely just because it was seen. For other texts the
probabilities of all words add up to one.

Single words are told apart by their whole 64-bit hashes. N-grams are told apart by
hashes of ``SPARE_BITS`` more bits than it takes to number all of them, so one that was
never seen gets the count of another with a chance of at most ``2 ** -SPARE_BITS``.

Words are lower-cased (A-Z) and every text ends with one end token. A null or
empty text is that token alone. A null ``held_out`` counts as training. Null ids
and repeated rows come back as they are; an empty table gives an empty one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.tables import stored
from punctual.llm.tokens import pieces, split_words
from punctual.session import cut_lineage

#: Stands for the end of a text; no word holds a line break.
END = "\n"
#: Words are counted and looked up by their 64-bit hash (XXH64, seed 42), as Spark computes it.
END_HASH = int(np.uint64(xxhash.xxh64_intdigest(END.encode(), 42)).view(np.int64))
CLASSES = MEMBERS = 16
UNITS = CLASSES * MEMBERS
#: Most frequent words that are units of their own.
OWN_UNITS = 64
SHARED = UNITS - OWN_UNITS
BUCKETS = 1 << 14
ROUNDS = 3
#: Tokens of one gradient step; gradient tables added up by one task.
STEP_TOKENS = 100_000
FAN_IN = 32
#: Counts that the prediction so far is worth when skip pairs, pairs and triples of words refine it, before learning.
PRIORS = (3000.0, 1000.0, 30.0)
#: Words before are told apart by the binary logarithm of their count, up to this.
LEVELS = 24
#: Tokens of one gradient step towards the worth of the three counts.
TUNING_TOKENS = 5_000
SPARE_BITS = 8
#: N-grams are added up in blocks of neighbouring keys: at least 2**LEAST_BITS, and more if one would get more tokens than BLOCK_TOKENS.
LEAST_BITS = 6
BLOCK_TOKENS = 1 << 21

ENCODED = "doc_ids array<long>, held_out array<boolean>, offsets binary, tokens long, codes binary, words binary, units binary"


def count_words(docs: DataFrame) -> tuple[int, int, Units, np.ndarray]:
    """Number of training tokens, of distinct ones, the units, and the size of each: its training tokens and one for each of its words.

    ``docs`` has ``text`` and ``held_out``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column("text"))
            used = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            trained = np.bincount(words.codes[np.repeat(used, np.diff(words.offsets))], minlength=len(words.vocabulary))
            own = [*words.vocabulary.filter(pa.array(trained > 0)).to_pylist(), END]
            columns = [hashes_of(own), shared_units(own), np.append(trained[trained > 0], used.sum())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "unit", "count"]).filter(pa.array(columns[2] > 0))

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens and words of each unit, and the most frequent words of this partition."""
        tokens, distinct, top = np.zeros(UNITS, dtype=np.int64), np.zeros(UNITS, dtype=np.int64), []
        for batch in batches:
            word, unit, count = (c.to_numpy() for c in batch.columns)
            np.add.at(tokens, unit, count)
            distinct += np.bincount(unit, minlength=UNITS)
            first = np.lexsort((word, -count))[:OWN_UNITS]
            top = sorted(top + list(zip((-count[first]).tolist(), word[first].tolist(), unit[first].tolist())))[:OWN_UNITS]
        rows = [(u, None, int(tokens[u]), int(distinct[u])) for u in np.flatnonzero(distinct).tolist()] + [(u, w, -c, 1) for c, w, u in top]
        columns = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["unit", "word", "count", "words"])

    counts = docs.mapInArrow(count, "word long, unit long, count long").groupBy("word").agg(F.min("unit").alias("unit"), F.sum("count").alias("count"))
    found = stored(counts.select("word", "unit", "count").mapInArrow(survey, "unit long, word long, count long, words long"), "words")
    sizes, total, distinct = np.zeros(UNITS), 0, 0
    for unit, count, words in found.where("word IS NULL").groupBy("unit").agg(F.sum("count"), F.sum("words")).collect():
        sizes[unit], total, distinct = count + words, total + count, distinct + words
    # The end token is a unit of its own, however rare.
    top = found.where(F.col("word").isNotNull())
    frequent = top.where(F.col("word") != END_HASH).orderBy(F.desc("count"), "word").limit(OWN_UNITS - 1).collect()
    ends = docs.where("NOT held_out").count()
    own = [(END_HASH, int(shared_units([END])[0]), ends), *((r["word"], r["unit"], r["count"]) for r in frequent)]
    for i, (_, unit, count) in enumerate(own):
        sizes[unit] -= count + 1 if count else 0
        sizes[i] = count + 1
    return total, distinct, Units([word for word, *_ in own]), sizes


def encode_texts(docs: DataFrame, units: Units) -> DataFrame:
    """Texts as word numbers, many texts to a row, with the words of that row and their units."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column("text"))
            codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
            offsets = words.offsets + np.arange(len(words.offsets))
            vocabulary = [*words.vocabulary.to_pylist(), END]
            own = units.of(vocabulary).astype(np.uint8).tobytes()
            listed = pa.Codec("zstd", 3).compress(" ".join(vocabulary).encode(), asbytes=True)
            row = (batch.column("doc_id"), batch.column("held_out"), offsets.tobytes(), len(codes), pack(codes), listed, own)
            yield pa.RecordBatch.from_arrays([_cell(x) for x in row], ["doc_ids", "held_out", "offsets", "tokens", "codes", "words", "units"])

    encoded = docs.select("doc_id", "text", "held_out").mapInArrow(run, ENCODED)
    return stored(encoded.withColumn("part", F.monotonically_increasing_id()), "encoded")


def pack(values: np.ndarray, kind: str = "<i4") -> bytes:
    """Whole numbers, compressed with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values.astype(kind).view(np.uint8).reshape(len(values), -1).T) if len(values) else b""
    return pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: str = "<i4") -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, width * size, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def _cell(value: bytes | int | pa.Array) -> pa.Array:
    """A column with one row, an array as a list."""
    if isinstance(value, (bytes, int)):
        return pa.array([value])
    return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value)


def hashes_of(words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w.encode(), 42) for w in words], dtype=np.uint64).view(np.int64)


def shared_units(words: list[str]) -> np.ndarray:
    """Units of words that have none of their own."""
    return np.array([OWN_UNITS + zlib.crc32(w[-2:].encode()) % SHARED for w in words], dtype=np.int64)


class Units:
    """Which unit a word belongs to. The most frequent words are known by their hashes."""

    def __init__(self, frequent: list[int]):
        self.own = {word: i for i, word in enumerate(frequent)}
        self.end = self.own[END_HASH]

    def of(self, words: list[str]) -> np.ndarray:
        hashes, unit = hashes_of(words), shared_units(words)
        for at in np.flatnonzero(np.isin(hashes, list(self.own))):
            unit[at] = self.own[int(hashes[at])]
        return unit


def _mixed(kind: int, *values: np.ndarray) -> np.ndarray:
    """64-bit hashes of features."""
    mixed = np.array([(kind + 1) * 0x9E3779B97F4A7C15 % (1 << 64)], dtype=np.uint64)
    for value in values:
        mixed = (mixed ^ np.asarray(value, dtype=np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        mixed = mixed ^ (mixed >> np.uint64(32))
    return mixed


def _bucket(kind: int, *values: np.ndarray) -> np.ndarray:
    """Hashed feature numbers."""
    return (_mixed(kind, *values) % np.uint64(BUCKETS)).astype(np.int64)


def distinct(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct of ``values``, unsigned 64-bit numbers below ``2 ** bits``, in order, and the place of each value among them.

    Numbers that leave room for it are sorted with their index in the low bits, which is faster than sorting indices.
    """
    room = len(values).bit_length()
    if bits + room > 64:
        return np.unique(values, return_inverse=True)
    joined = np.sort(values << np.uint64(room) | np.arange(len(values), dtype=np.uint64))
    ordered = joined >> np.uint64(room)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    place = np.empty(len(values), dtype=np.int64)
    place[(joined & np.uint64((1 << room) - 1)).view(np.int64)] = np.cumsum(first) - 1
    return ordered[first], place


def _words_before(tokens: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token and the one before that; ``end`` where the text has none."""
    before = np.concatenate([[end], tokens[:-1]])
    return before, np.where(before == end, end, np.concatenate([[end, end], tokens[:-2]])[: len(tokens)])


def _softmax_logs(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    logits = sum(weights[f] for f in features)
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


class Contexts:
    """The distinct contexts of a sequence of units, so that each is evaluated once."""

    def __init__(self, units: np.ndarray, end: int):
        before, skipped = _words_before(units, end)
        self.kind, self.member = np.divmod(units, MEMBERS)
        pairs, self.pair = np.unique(before * UNITS + skipped, return_inverse=True)
        last, other = np.divmod(pairs, UNITS)
        self.pairs = [_bucket(0, last * 0), _bucket(1, last), _bucket(2, other), _bucket(3, last, other)]
        inner, self.inner = np.unique(before * CLASSES + self.kind, return_inverse=True)
        last, kind = np.divmod(inner, CLASSES)
        self.inners = [_bucket(4, kind), _bucket(5, kind, last)]

    def log_chances(self, weights: np.ndarray) -> np.ndarray:
        """Natural logarithm of each unit's probability in its context."""
        return _softmax_logs(weights, self.pairs)[self.pair, self.kind] + _softmax_logs(weights, self.inners)[self.inner, self.member]

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Of the mean log-probability."""
        total = np.zeros(weights.size)
        for features, row, target in ((self.pairs, self.pair, self.kind), (self.inners, self.inner, self.member)):
            seen = np.bincount(row * MEMBERS + target, minlength=len(features[0]) * MEMBERS).reshape(-1, MEMBERS)
            change = (seen - seen.sum(axis=1, keepdims=True) * np.exp(_softmax_logs(weights, features))).ravel()
            for feature in features:
                total += np.bincount((feature[:, None] * MEMBERS + np.arange(MEMBERS)).ravel(), change, weights.size)
        return total.reshape(weights.shape) / len(self.kind)


class Ngrams:
    """The words and n-grams of whole words in a row of encoded texts.

    ``words`` are the hashes of words, ``grams`` the first ``width`` bits of those of n-grams, each distinct and in
    order; ``keys`` are both. ``at`` has five rows with the place in ``keys`` for each token: of the word, of the word
    two before it as a context, of the skip pair, of the pair and of the triple that end at the token.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, held_out: list[bool], words: list[str], width: int = 64):
        self.offsets = offsets
        self.text = np.repeat(np.arange(len(held_out)), np.diff(offsets))
        self.trained = ~np.array(held_out, dtype=bool)[self.text]
        hashes, size = hashes_of(words), len(words)
        before, skipped = _words_before(codes, size - 1)
        now, last, other = hashes[codes], hashes[before], hashes[skipped]
        self.words, word = np.unique(hashes.view(np.uint64), return_inverse=True)
        grams = [_mixed(7, hashes), _mixed(8, other, now), _mixed(9, last, now), _mixed(10, other, last, now)]
        self.grams, found = distinct(np.concatenate(grams) >> np.uint64(64 - width), width)
        self.keys = np.concatenate([self.words, self.grams])
        found += len(self.words)
        self.at = np.stack([word[codes], found[:size][skipped], *found[size:].reshape(3, -1)])

    def counts(self) -> np.ndarray:
        """How often each key is in the training texts of this row."""
        return np.bincount(self.at[:, self.trained].ravel(), minlength=len(self.keys))

    def others(self, counts: np.ndarray) -> np.ndarray:
        """For each row of ``at`` the counts in all training texts but the token's own; ``counts`` has those of ``keys`` in all of them."""
        others = counts[self.at]
        own = self.text[self.trained] * len(self.keys) + self.at[:, self.trained]
        _, place = distinct(own.ravel().view(np.uint64), (len(self.offsets) * len(self.keys)).bit_length())
        others[:, self.trained] -= np.bincount(place)[place].reshape(own.shape)
        return others

    def evidence(self, others: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For skip pairs, pairs and triples the counts of each and of the words before it."""
        word, context, skip, pair, triple = others
        first = self.offsets[:-1]
        # Before the first word stands the end of a text, which is also the last token of its own.
        last, both = np.roll(word, 1), np.roll(pair, 1)
        last[first] = both[first] = word[self.offsets[1:] - 1]
        return [(skip, context), (pair, last), (triple, both)]


def start_mixing() -> np.ndarray:
    """Logarithms of what the prediction so far is worth, by kind of count and ``LEVELS``."""
    return np.repeat(np.log(PRIORS)[:, None], LEVELS, axis=1)


def refine(chances: np.ndarray, evidence: list[tuple[np.ndarray, np.ndarray]], mixing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token from that without n-grams, and the gradient of the mean log-probability by ``mixing``."""
    steps = []
    for (seen, among), worth in zip(evidence, mixing):
        level = np.minimum(np.frexp(among)[1], LEVELS - 1)
        prior = np.exp(worth[level])
        before, left = chances, prior / (among + prior)
        chances = seen / (among + prior) + left * before
        steps.append((level, left, left * (before - chances)))
    gradient, passed = np.zeros(mixing.shape), 1 / chances / max(len(chances), 1)
    for own, (level, left, change) in zip(gradient[::-1], reversed(steps)):
        own += np.bincount(level, passed * change, LEVELS)
        passed = passed * left
    return chances, gradient


def tune(chances: np.ndarray, evidence: list[tuple[np.ndarray, np.ndarray]], mixing: np.ndarray, rate: float = 0.3) -> np.ndarray:
    """``mixing`` after gradient steps over these tokens."""
    mixing, squares = mixing.copy(), np.full(mixing.shape, 1e-8)
    for start in range(0, len(chances), TUNING_TOKENS):
        part = slice(start, start + TUNING_TOKENS)
        gradient = refine(chances[part], [(seen[part], among[part]) for seen, among in evidence], mixing)[1]
        squares += gradient**2
        mixing += rate * gradient / np.sqrt(squares)
    return mixing


def key_width(tokens: int) -> int:
    """Bits that tell the n-grams of so many tokens apart: there are at most five keys for each."""
    return min(64, (5 * tokens).bit_length() + SPARE_BITS)


def count_ngrams(encoded: DataFrame, tokens: int) -> DataFrame:
    """Counts in all training texts for the n-grams of each row of ``encoded``: ``owner``, ``block`` and the packed ``counts`` of its keys in order.

    Keys travel as the differences between neighbours, which take few bits. The first blocks hold the words,
    of which there are fewer than n-grams.
    """
    width = key_width(tokens)
    bits = max(LEAST_BITS, (tokens // BLOCK_TOKENS).bit_length(), width - 32)
    word_blocks = 1 << (bits - 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ngrams = Ngrams(*_texts(row), width)
                words, grams = np.split(ngrams.counts(), [len(ngrams.words)])
                yield blocks(row["part"], ngrams.words, words, 64, 0, word_blocks)
                yield blocks(row["part"], ngrams.grams, grams, width, word_blocks, 1 << bits)

    def blocks(part: int, keys: np.ndarray, counts: np.ndarray, width: int, first: int, number: int) -> pa.RecordBatch:
        """Keys of ``width`` bits and their counts in up to ``number`` blocks, numbered from ``first``."""
        starts = np.arange(number, dtype=np.uint64) << np.uint64(width - number.bit_length() + 1)
        edges = np.append(np.searchsorted(keys, starts), len(keys))
        used = np.flatnonzero(np.diff(edges))
        steps = np.diff(keys, prepend=np.uint64(0))
        steps[edges[used]] = keys[edges[used]] - starts[used]
        parts = [slice(edges[b], edges[b + 1]) for b in used]
        packed = [[pack(values[p], kind) for p in parts] for values, kind in ((steps, step_kind(first)), (counts, "<i4"))]
        columns = [np.full(len(used), part), first + used, np.diff(edges)[used], *packed]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["owner", "block", "size", "steps", "counts"])

    def step_kind(block: int) -> str:
        return "<u8" if block < word_blocks else "<u4"

    def add(block: pa.Table) -> pa.Table:
        sizes, kinds = block.column("size").to_pylist(), (("steps", step_kind(block.column("block")[0].as_py())), ("counts", "<i4"))
        steps, counts = ([unpack(x.as_py(), n, kind) for x, n in zip(block.column(name), sizes)] for name, kind in kinds)
        keys = np.concatenate([np.cumsum(own, dtype=np.uint64) for own in steps])
        _, place = distinct(keys, int(keys.max()).bit_length())
        totals = np.bincount(place, np.concatenate(counts)).astype(np.int64)[place]
        packed = [pack(part, "<i8") for part in np.split(totals, np.cumsum(sizes)[:-1])]
        return block.select(["owner", "block", "size"]).append_column("counts", pa.array(packed, pa.binary()))

    cuts = encoded.select("part", "held_out", "offsets", "codes", "words").mapInArrow(cut, "owner long, block long, size long, steps binary, counts binary")
    return stored(cuts.groupBy("block").applyInArrow(add, "owner long, block long, size long, counts binary"), "ngrams")


def _texts(row: dict) -> tuple[np.ndarray, np.ndarray, list[bool], list[str]]:
    """Word numbers, offsets, held-out marks and words of a row of encoded texts."""
    offsets = np.frombuffer(row["offsets"], dtype=np.int64)
    words = pa.input_stream(pa.BufferReader(row["words"]), compression="zstd").read().decode().split(" ")
    return unpack(row["codes"], offsets[-1]), offsets, row["held_out"], words


def _average(changes: DataFrame) -> np.ndarray:
    """Mean of the weight changes of all partitions, by tokens; added up in steps so that no task gets more than a few."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype=np.float32) for x in table.column("change"))
        return pa.table({"at": table.column("at")[:1], "tokens": [sum(table.column("tokens").to_pylist())], "change": [total.tobytes()]})

    changes = cut_lineage(changes)
    most = changes.agg(F.max("at")).first()[0]
    while most:
        most //= FAN_IN
        changes = cut_lineage(changes.withColumn("at", F.expr(f"at div {FAN_IN}")).groupBy("at").applyInArrow(add, changes.schema))
    rows = changes.collect()
    if not rows:
        return np.zeros((BUCKETS, MEMBERS), dtype=np.float32)
    return np.frombuffer(rows[0]["change"], dtype=np.float32).reshape(BUCKETS, MEMBERS) / max(rows[0]["tokens"], 1)


def train(encoded: DataFrame, end: int, rounds: int = ROUNDS, rate: float = 0.3) -> np.ndarray:
    """Feature weights after ``rounds`` passes over all training texts; ``end`` is the unit of the end token."""
    coded = encoded.select("held_out", "offsets", "codes", "units")
    weights = np.zeros((BUCKETS, MEMBERS), dtype=np.float32)
    squares = 1e-6
    for _ in range(rounds):
        start = coded.sparkSession.sparkContext.broadcast(weights)

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, tokens = start.value.astype(np.float64), 0
            square = np.full(own.shape, squares)
            for batch in batches:
                for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                    offsets = np.frombuffer(row["offsets"], dtype=np.int64)
                    used = np.repeat(~np.array(row["held_out"], dtype=bool), np.diff(offsets))
                    found = np.frombuffer(row["units"], dtype=np.uint8).astype(np.int64)[unpack(row["codes"], offsets[-1])[used]]
                    for part in np.array_split(found, -(-len(found) // STEP_TOKENS)) if len(found) else []:
                        gradient = Contexts(part, end).gradient(own)
                        square += gradient**2
                        own += rate * gradient / np.sqrt(square)
                        tokens += len(part)
            if tokens:
                change = ((own - start.value) * tokens).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([change.tobytes()], pa.binary())], ["tokens", "change"])

        changes = coded.mapInArrow(step, "tokens long, change binary").select(F.spark_partition_id().cast("long").alias("at"), "tokens", "change")
        weights = weights + _average(changes)
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per row of ``docs`` its tokens, known tokens, and log10 probability by word counts (``base_score``) and by the model.

    Learns from the rows for which ``held_out`` isn't true. ``train_tokens`` is
    the number of tokens learned from.
    """
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    total, distinct, units, sizes = count_words(texts)
    encoded = encode_texts(texts, units)
    weights = docs.sparkSession.sparkContext.broadcast(train(encoded, units.end))
    tokens = encoded.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    width, ngrams = key_width(tokens), count_ngrams(encoded, tokens)

    def predict(part: pa.Table, known: pa.Table) -> tuple[Ngrams, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The n-grams of a row of texts, the count of each token, its probability without n-grams, and the evidence of those."""
        row = part.to_pylist()[0]
        codes, offsets, held, words = _texts(row)
        own, unit = Ngrams(codes, offsets, held, words, width), np.frombuffer(row["units"], dtype=np.uint8).astype(np.int64)
        blocks = known.sort_by("block").select(["counts", "size"]).to_pylist()
        seen = np.concatenate([unpack(b["counts"], b["size"], "<i8") for b in blocks])
        others = own.others(seen)
        inside = (others[0] + 1) / (sizes[unit] + 1)[codes]
        return own, seen[own.at[0]], np.exp(Contexts(unit[codes], units.end).log_chances(weights.value)) * inside, own.evidence(others)

    def learn(part: pa.Table, known: pa.Table) -> pa.Table:
        own, _, chances, evidence = predict(part, known)
        used = own.trained
        mixing = tune(chances[used], [(seen[used], among[used]) for seen, among in evidence], start_mixing()).ravel()
        return pa.table({"at": np.arange(len(mixing)), "tokens": np.full(len(mixing), used.sum()), "worth": mixing})

    parts = encoded.select("part", "doc_ids", "held_out", "offsets", "codes", "words", "units")
    steps = parts.drop("doc_ids").groupBy("part").cogroup(ngrams.groupBy("owner")).applyInArrow(learn, "at long, tokens long, worth double")
    mixing = start_mixing()
    for at, worth in steps.where("tokens > 0").groupBy("at").agg(F.sum(F.col("worth") * F.col("tokens")) / F.sum("tokens")).collect():
        mixing.flat[at] = worth

    def score(part: pa.Table, known: pa.Table) -> pa.Table:
        own, count, chances, evidence = predict(part, known)
        model = np.log10(refine(chances, evidence, mixing)[0])
        base = np.log10(count + 1) - np.log10(total + distinct + 1)
        sums = [np.add.reduceat(x, own.offsets[:-1]) for x in ((count > 0).astype(np.int64), base, model)]
        return pa.table(
            [part.column("doc_ids").combine_chunks().flatten(), part.column("held_out").combine_chunks().flatten(), np.diff(own.offsets), sums[0], np.full(len(sums[0]), total), *sums[1:]],
            names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    return (
        parts.groupBy("part")
        .cogroup(ngrams.groupBy("owner"))
        .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
