"""Jobs over a corpus folder: each applies one operator to its whole table.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``benchmark``
(item_id, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.llm import audit, bitslices, bpe, licences, line_rules, line_runs, maxent, mixing, pii, ranking, simhash, spans, toxicity

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Fixed split of documents by a checksum of their id; null for null ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def default_tokenizer() -> str:
    """Tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the others; a seventh is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    return maxent.score_texts(docs, F.coalesce(_fold(7) == 2, F.lit(False)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = bitslices.top_k(vectors, F.col("id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third is held out from learning."""
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, docs.where(~held_out), _table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    judged = line_rules.judge_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of lines that repeat an earlier one."""
    return line_runs.drop_repeated_lines(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), default_tokenizer())


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = licences.scan_licences(_table(spark, data_dir, "documents"))
    named, quoted = (F.transform(c, lambda x: x["label"]) for c in ("phrases", "spans"))
    words = F.transform("phrases", lambda p: p["word"])
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    cover = F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, quoted)).alias("labels"),
        F.least(F.greatest(cover, F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)), F.lit(1.0)).alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, spans and a digest of the spans found by patterns."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = F.array(*[F.lit(k) for k in pii.KINDS])
    order = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]), s["first"], s["end"], s["kind"].alias("kind"))))
    listed = lambda spans: F.array_join(F.transform(order(spans), lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    planned = mixing.with_copies(docs, "copies").withColumn("size", mixing.word_count("text"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to find leaked passages."""
    return ranking.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it an edited copy and the next document are."""
    return spans.compare_with_next(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove of each source, in every order of applying them."""
    return audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
