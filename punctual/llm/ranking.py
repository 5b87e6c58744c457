"""Exact ranked search: the best documents for each of a set of query texts.

A document scores by the terms it shares with an item: rare terms weigh more,
repeats count less and less, and long documents need more of them. All arithmetic
but the logarithm in a term's weight is in whole numbers, so equal scores are equal.

Documents are kept as term vectors, restricted to the terms of the items. For an
item, a block of documents forms a tree: the item's terms that a document holds, in
order of frequency from the rarest on, are its path, so documents with the same rare
terms share one. Every node knows the highest term count and the lowest length
penalty below it. Together they bound what a subtree can score. The search goes
depth first, most promising child first, and leaves out subtrees that can't reach
the item's results so far.

A null or text without terms is no candidate and, as an item, has no results. Items
are told apart by row, so a repeated item gets its results twice. Repeated documents
are candidates each, and null document ids rank last among equal scores. Empty tables
give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from punctual.llm.tables import stored
from punctual.llm.tokens import pieces, split_terms

K = 50
#: Terms of the items that are searched for together; bounds what is sent to every task.
ITEM_TERMS = 1 << 20

VECTORS = "doc_id long, size long, terms array<int>, counts array<int>"


def item_terms(items: DataFrame) -> DataFrame:
    """``(item, item_id, terms)``: the distinct terms of every row of ``items(item_id, text)``, rows being numbered by ``item``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_terms(batch.column("text"))
            own = [np.unique(words.codes[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
            terms = [words.vocabulary.take(pa.array(codes)).cast(pa.string()).to_pylist() for codes in own]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.string()))], ["item_id", "terms"])

    found = items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(run, "item_id long, terms array<string>")
    return stored(found.where(F.size("terms") > 0).withColumn("item", F.monotonically_increasing_id()), "items")


def term_vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document with terms how many it has (``size``), and places in ``vocabulary`` and counts of those found there."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.string()).cast(pa.binary())
        for batch in pieces(batches, "text"):
            words = split_terms(batch.column("text"))
            place = pc.index_in(words.vocabulary.cast(pa.binary()), known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
            size = np.diff(words.offsets)
            owner = np.repeat(np.arange(len(size)), size)[place >= 0]
            pairs, counts = np.unique(owner * len(known) + place[place >= 0], return_counts=True)
            owner, terms = np.divmod(pairs, max(len(known), 1))
            ends = pa.array(np.searchsorted(owner, np.arange(len(size) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, counts)]
            rows = pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(size), *lists], ["doc_id", "size", "terms", "counts"])
            yield rows.filter(pa.array(size > 0))

    return docs.select("doc_id", "text").mapInArrow(run, VECTORS)


def gain(weight: np.ndarray, count: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score; grows with its count and falls with the length penalty."""
    return weight * (1_000_000_000 * count // (1000 * count + 20 * penalty))


class DocumentTree:
    """Documents of a block by the terms of one item that they hold, rarest first.

    ``owner``, ``rank`` and ``count`` have an entry per document and term, in order
    of document and rank; ``penalty`` has one per document, ``weights`` one per rank.
    """

    def __init__(self, owner: np.ndarray, rank: np.ndarray, count: np.ndarray, penalty: np.ndarray, weights: np.ndarray):
        self.docs, self.starts, self.sizes = np.unique(owner, return_index=True, return_counts=True)
        self.rank, self.count, self.weights, self.penalty = rank, count, weights, penalty[self.docs]
        node, live, total = np.zeros(len(self.docs), dtype=np.int64), np.arange(len(self.docs)), 1
        levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        while len(live):
            at = self.starts[live] + len(levels)
            paths, own = np.unique(node[live] * len(weights) + rank[at], return_inverse=True)
            parent, term = np.divmod(paths, len(weights))
            most, least = np.zeros(len(paths), dtype=np.int64), np.full(len(paths), np.iinfo(np.int64).max)
            np.maximum.at(most, own, count[at])
            np.minimum.at(least, own, self.penalty[live])
            levels.append((total, parent, gain(weights[term], most, least)))
            node[live] = total + own
            total += len(paths)
            live = live[self.sizes[live] > len(levels)]
        below, above = np.zeros(total, dtype=np.int64), np.zeros(total, dtype=np.int64)
        for first, parent, gains in reversed(levels):
            np.maximum.at(below, parent, gains + below[first : first + len(parent)])
        for first, parent, gains in levels:
            above[first : first + len(parent)] = above[parent] + gains
        #: Highest score that a document at or below each node can have.
        self.bound = above + below
        parents = np.concatenate([[-1], *(parent for _, parent, _ in levels)])
        self.children = np.searchsorted(parents, np.arange(total + 1))
        self.members = np.argsort(node, kind="stable")
        self.ends = np.searchsorted(node[self.members], np.arange(total + 1))

    def search(self, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Brings the heap ``best`` of ``(score, -id)`` up to date with the documents of the tree."""
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            least = best[0][0] if len(best) == k else 1
            if self.bound[node] < least:
                continue
            here = self.members[self.ends[node] : self.ends[node + 1]]
            if len(here):
                at = self.starts[here][:, None] + np.arange(self.sizes[here[0]])
                scores = gain(self.weights[self.rank[at]], self.count[at], self.penalty[here][:, None]).sum(axis=1)
                own = ids[self.docs[here]]
                for i in np.lexsort((own, -scores))[:k].tolist():
                    found = (int(scores[i]), -int(own[i]))
                    if found[0] > 0:
                        heappush(best, found) if len(best) < k else heappushpop(best, found)
            first, last = self.children[node], self.children[node + 1]
            bounds = self.bound[first:last]
            open_nodes += (first + np.argsort(bounds, kind="stable")).tolist()


def _search_block(vectors: DataFrame, items: list[Row], vocabulary: list[str], k: int) -> DataFrame:
    """The best ``k`` documents that each task finds for each of ``items``."""
    documents, length = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)
    place = {term: i for i, term in enumerate(vocabulary)}
    wanted = []
    for row in items:
        terms = np.array([place[t] for t in row["terms"]])
        wanted.append((row["item"], row["item_id"], terms[np.lexsort((terms, holding[terms]))]))
    shared = vectors.sparkSession.sparkContext.broadcast((wanted, weight))
    last = np.iinfo(np.int64).max

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for batch in batches:
            ids = batch.column("doc_id").fill_null(last).to_numpy()
            penalty = 50 + 50 * batch.column("size").to_numpy() * documents // length
            terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            owner = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            order = np.argsort(terms, kind="stable")
            edges = np.searchsorted(terms[order], np.arange(len(weight) + 1))
            for (_, _, own), found in zip(wanted, best):
                at = np.concatenate([order[edges[t] : edges[t + 1]] for t in own])
                rank = np.repeat(np.arange(len(own)), edges[own + 1] - edges[own])
                sequence = np.argsort(owner[at] * len(own) + rank)
                at, rank = at[sequence], rank[sequence]
                DocumentTree(owner[at], rank, counts[at], penalty, weight[own]).search(ids, found, k)
        rows = [(item, item_id, None if -negative == last else -negative, score) for (item, item_id, _), found in zip(wanted, best) for score, negative in found]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "item_id", "doc_id", "score"])

    return vectors.mapInArrow(run, "item long, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best rows of ``docs`` with a score above 0 for each row of ``items(item_id, text)``.

    Items are searched for in blocks of a bounded number of terms.
    """
    asked = item_terms(items)
    total = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = total // ITEM_TERMS + 1
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()
        vocabulary = sorted({term for row in own for term in row["terms"]})
        part = _search_block(stored(term_vectors(docs, vocabulary), "vectors"), own, vocabulary, k)
        found = part if found is None else found.unionAll(part)
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
