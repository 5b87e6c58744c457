"""Toxicity scores from subword embeddings averaged into a linear softmax.

Each word is the average of the vectors of its character n-grams and of the word
itself, so misspellings share most of a known word's vector. Words are averaged
over windows of a text and a linear softmax turns the average into a probability;
a text scores as its most toxic window, so a long text can't dilute an insult.
Vectors and softmax are trained together in numpy on a bounded sample of labelled
documents and sent to the executors as one array.

Only texts are used for a score. A null or empty text scores as a window without
words. Null ids and repeated rows are scored like others. Labels that are null
are left out; a document with contradicting labels counts as toxic. Without
labels of both kinds every text scores 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.llm.tables import free_name
from punctual.llm.tokens import Words, pieces, ragged, split_words

#: Score from which a text counts as toxic.
THRESHOLD = 0.7
#: Bounds of the training sample: documents of each label, and characters of each document.
SAMPLE_DOCS = 3000
SAMPLE_CHARS = 20_000

WINDOW = 32
NGRAMS = (4, 5, 6)
BUCKETS = 1 << 19
DIMENSIONS = 8
#: Standard errors by which a bucket's frequency in toxic and clean texts must differ; others would only memorise single texts and stay zero.
LEAST_SIGNAL = 4.0

#: How much more a toxic text counts in training than a clean one, as there are fewer of them.
TOXIC_WEIGHT = 3.0


def subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and buckets of the character n-grams of every word, and of the words themselves."""
    words = [f"<{w}>" for w in vocabulary.to_pylist()]
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
    owners = [np.arange(len(words))]
    buckets = [np.fromiter((zlib.crc32(w.encode()) for w in words), dtype=np.uint64, count=len(words))]
    hashed = np.zeros(len(letters), dtype=np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        hashed = (hashed[: len(letters) - n + 1] ^ letters[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
        if n in NGRAMS:
            inside = left[: len(hashed)] >= n
            owners.append(owner[: len(hashed)][inside])
            buckets.append(hashed[inside])
    return np.concatenate(owners), (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window of every text, and first word and end of every window; one starts at each word that has a whole window left."""
    size = np.diff(offsets)
    count = np.maximum(size - WINDOW, 0) + 1
    first = ragged(offsets[:-1], count)
    return np.cumsum(count) - count, first, np.minimum(first + WINDOW, np.repeat(offsets[1:], count))


def window_scores(words: Words, first: np.ndarray, end: np.ndarray, features: tuple[np.ndarray, np.ndarray], odds: np.ndarray) -> np.ndarray:
    """Log-odds that each window is toxic, without the constant part; ``odds`` has what each bucket adds."""
    owners, buckets = features
    size = len(words.vocabulary)
    word = np.bincount(owners, odds[buckets], size) / np.maximum(np.bincount(owners, minlength=size), 1)
    total = np.concatenate([[0.0], np.cumsum(word[words.codes])])
    return (total[end] - total[first]) / np.maximum(end - first, 1)


def separation(words: Words, toxic: np.ndarray, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """By how many standard errors each bucket is more frequent among toxic texts than among clean ones."""
    size = len(words.vocabulary)
    text, word = np.divmod(np.unique(np.repeat(np.arange(len(toxic)), np.diff(words.offsets)) * size + words.codes), size)
    owners, buckets = features
    number = np.array([np.sum(toxic == kind) for kind in (0, 1)])
    found = [np.bincount(buckets, np.bincount(word[toxic[text] == kind], minlength=size)[owners], BUCKETS) for kind in (0, 1)]
    clean, bad = (np.minimum(f, n) / n for f, n in zip(found, number))
    both = (clean * number[0] + bad * number[1]) / number.sum()
    return (bad - clean) / np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / number).sum())


class SubwordSoftmax:
    """Bucket vectors and a linear softmax over the classes clean and toxic."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.vectors = np.zeros((BUCKETS, DIMENSIONS))
        self.weights = rng.normal(0, 0.5, (DIMENSIONS, 2))
        self.bias = np.zeros(2)

    def odds(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to the log-odds of the class toxic, and their constant part."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0]), float(self.bias[1] - self.bias[0])

    def fit(self, words: Words, toxic: np.ndarray, epochs: int = 30, batch: int = 256, rate: float = 0.5, seed: int = 2) -> SubwordSoftmax:
        """Trains by Adagrad on one window of each text per epoch, the one that looks most toxic."""
        rng = np.random.default_rng(seed)
        features = subwords(words.vocabulary)
        signal = separation(words, toxic, features)
        self.vectors = np.where(np.abs(signal) >= LEAST_SIGNAL, signal, 0)[:, None] * (self.weights[:, 1] - self.weights[:, 0])
        parts = np.bincount(features[0])
        telling = np.flatnonzero(signal[features[1]] ** 2 >= LEAST_SIGNAL**2)
        telling = telling[np.argsort(features[0][telling], kind="stable")]
        buckets, counts = features[1][telling], np.bincount(features[0][telling], minlength=len(parts))
        starts = np.cumsum(counts) - counts
        opening, first, end = windows(words.offsets)
        text = np.repeat(np.arange(len(toxic)), np.diff(np.append(opening, len(first))))
        squares = [np.full_like(x, 1e-8) for x in (self.vectors, self.weights, self.bias)]
        for _ in range(epochs):
            look = window_scores(words, first, end, features, self.odds()[0])
            best = np.flatnonzero(look == np.maximum.reduceat(look, opening)[text])
            chosen = best[np.unique(text[best], return_index=True)[1]]
            for part in np.array_split(rng.permutation(chosen), -(-len(chosen) // batch)):
                size = end[part] - first[part]
                codes = words.codes[ragged(first[part], size)]
                owner = np.repeat(np.repeat(np.arange(len(part)), size), counts[codes])
                share = np.repeat(1 / (np.repeat(size, size) * parts[codes]), counts[codes])
                used, bucket = np.unique(buckets[ragged(starts[codes], counts[codes])], return_inverse=True)
                vectors = self.vectors[used]
                mean = np.stack([np.bincount(owner, share * vectors[bucket, d], len(part)) for d in range(DIMENSIONS)], axis=1)
                logits = mean @ self.weights + self.bias
                chance = np.exp(logits - np.logaddexp(*logits.T)[:, None])
                kind = toxic[text[part]]
                error = (chance - np.stack([1 - kind, kind], axis=1)) * np.where(kind == 1, TOXIC_WEIGHT, 1)[:, None] / len(part)
                pull = np.bincount(bucket, share * error[owner, 1], len(used))[:, None] * (self.weights[:, 1] - self.weights[:, 0])
                for value, square, at, gradient in (
                    (self.vectors, squares[0], used, pull),
                    (self.weights, squares[1], slice(None), mean.T @ error),
                    (self.bias, squares[2], slice(None), error.sum(axis=0)),
                ):
                    square[at] += gradient**2
                    value[at] -= rate * gradient / np.sqrt(square[at])
        return self


def sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels to train on: of each label, at most ``SAMPLE_DOCS`` documents of at most ``SAMPLE_CHARS`` characters."""
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.where(F.length("text") <= SAMPLE_CHARS)
    order = [F.xxhash64("doc_id"), F.col("text")]
    # Ids are chosen first, so that texts needn't be shuffled to meet their labels.
    usable = short.select("doc_id").distinct().join(marked, "doc_id")
    chosen = [usable.where(F.col("toxic") == kind).orderBy(order[0]).limit(SAMPLE_DOCS) for kind in (0, 1)]
    picked = [short.select("doc_id", "text").join(F.broadcast(c), "doc_id").orderBy(*order).limit(SAMPLE_DOCS) for c in chosen]
    return picked[0].unionAll(picked[1]).select("text", F.col("toxic").cast("long").alias("toxic"))


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Log-odds of each bucket and their constant part. The sample is trained on in one task; only these come back."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        toxic = np.concatenate([np.zeros(0, dtype=np.int64), *[b.column("toxic").to_numpy() for b in rows]])
        if 0 < toxic.sum() < len(toxic):
            words = split_words(pa.concat_arrays([b.column("text") for b in rows]))
            odds, constant = SubwordSoftmax().fit(words, toxic).odds()
            yield pa.RecordBatch.from_arrays([pa.array([odds.astype(np.float32).tobytes()], pa.binary()), pa.array([constant])], ["odds", "constant"])

    found = sample(docs, labels).coalesce(1).mapInArrow(fit, "odds binary, constant double").collect()
    return (np.frombuffer(found[0]["odds"], dtype=np.float32), found[0]["constant"]) if found else (np.zeros(BUCKETS, dtype=np.float32), -np.inf)


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, score: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic, learned from the rows of ``training`` that ``labels`` marks."""
    odds, constant = learn(training, labels)
    shared = docs.sparkSession.sparkContext.broadcast(odds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch.column("text"))
            opening, first, end = windows(words.offsets)
            most = np.maximum.reduceat(window_scores(words, first, end, subwords(words.vocabulary), shared.value), opening)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-constant - most)))], [*batch.schema.names, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    score = free_name(docs, "_score")
    return score_toxicity(docs, docs, labels, score).where(F.col(score) < threshold).drop(score)
