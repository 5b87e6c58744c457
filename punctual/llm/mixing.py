"""Mix document sources to target weights by repeating or thinning their documents.

Each source's words are counted, the total is shared out by weight, and every
document is emitted ``floor(rate)`` times plus one more copy with probability
equal to the fraction, drawn from a hash of the document. A null text has no
words, a null source is a source of its own (last in order), rows with the same
id and text share their draw, and an empty table stays empty. Extra columns are
carried along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.tables import free_name, stored, with_position


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3.0) -> DataFrame:
    """Per source its words (``source_size``) and the words the mix should take (``target``).

    Sources in code-point order weigh ``weights``, repeating. Together they are
    due all words; a source gives at most ``max_repeats`` times its own words and
    what exceeds that is shared by weight among the others until none is above.
    Only sums over all sources reach the driver.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    placed = with_position(sizes, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = stored(
        placed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("most")),
        "sources",
    )
    level, last = 0.0, -1.0
    while level != last:
        full = F.col("most") < F.col("weight") * level
        total, given, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(full, F.col("most")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
        ).first()
        last, level = level, max(level, (total - given) / open_weight) if open_weight else level
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def with_copies(
    docs: DataFrame, copies: str, source_size: str = "source_size", target: str = "target", seed: int = 17, **shares
) -> DataFrame:
    """``docs`` with the size and target of each row's source and the number of ``copies`` the mix takes of it."""
    source = free_name(docs, "_source")
    targets = source_targets(docs, **shares).toDF(source, source_size, target)
    rate = F.when(F.col(source_size) > 0, F.col(target) / F.col(source_size)).otherwise(0.0)
    draw = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND((1 << 53) - 1) / float(1 << 53)
    count = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    joined = docs.join(targets, F.col("source").eqNullSafe(F.col(source)))
    return joined.withColumn(copies, count.cast("int")).drop(source)


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: columns of ``docs``, each row as often as the mix takes it."""
    copies, size, target, one = (free_name(docs, x) for x in ("_copies", "_source_size", "_target", "_one"))
    planned = with_copies(docs, copies, size, target, **options)
    return planned.withColumn(one, F.explode(F.array_repeat(F.lit(1), F.col(copies)))).select(*docs.columns)
