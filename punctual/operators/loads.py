"""Which staged loads a transform run accepts.

A load is applied whole or not at all. It is rejected when

* two of its rows share a leg key (keys compare exactly);
* a value is longer than its staging limit (excess trailing spaces allowed);
* after applying it, two facts on one date with different (origin,
  destination) would share the route label ``origin-destination``.

The first two checks look at one load alone. The third depends on which
earlier loads were accepted, but only through the few (date, label) groups
that ever hold two different pairs. Those "contested" groups are resolved
exactly by :func:`_resolve_contested`, which decides loads in rounds: a load
is decided once every earlier candidate touching one of its groups is
decided. Loads touching no contested group are decided in one pass, so the
whole history is validated with a handful of shuffles instead of one job per
load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.delays import route_label
from punctual.functions.text import any_over_limit
from punctual.schemas import LEG_KEY
from punctual.session import cut_lineage, stored_table
from punctual.sources.staged import in_apply_order


def repeated_keys_per_load(rows: DataFrame) -> DataFrame:
    """Leg keys held by two or more distinct rows of one load.

    Copies of a row share its ``row_id``, so a key is repeated exactly when
    its smallest and largest row ids differ; min and max keep this a plain
    hash aggregate that tolerates delivered copies.
    """
    return (
        rows.groupBy("load_id", *LEG_KEY)
        .agg(F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row"))
        .where(F.col("first_row") != F.col("last_row"))
    )


def load_checks(rows: DataFrame) -> DataFrame:
    """Per load when it came, its rows, leg keys held by several of them, and rows beyond a limit; copies of a row count once.

    Nearly every row has a leg of its own, so grouping by leg would hold all rows of
    a task in hash tables. They are sorted by leg instead, which takes less memory
    and can spill.
    """
    leg = Window.partitionBy("load_id", *LEG_KEY).orderBy(F.asc_nulls_last("row_id"), F.desc("long"))
    sorted_rows = rows.select("load_id", *LEG_KEY, "row_id", "created_at", any_over_limit().alias("long")).select(
        "load_id", "created_at", "long",
        (F.col("row_id").isNotNull() & ~F.lag("row_id").over(leg).eqNullSafe(F.col("row_id"))).alias("first_copy"),
        F.dense_rank().over(leg.orderBy(F.asc_nulls_last("row_id"))).alias("row_of_leg"),
    )
    return sorted_rows.groupBy("load_id").agg(
        F.min("created_at").alias("loaded_at"),
        F.count_if("first_copy").alias("rows"),
        F.count_if(F.col("first_copy") & (F.col("row_of_leg") == 2)).cast("int").alias("repeated_keys"),
        F.count_if(F.col("first_copy") & F.col("long")).cast("int").alias("too_long"),
    )


def route_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (load, date, label, origin, destination) a load brings."""
    return (
        rows.select("load_id", "flight_date", "origin", "destination")
        .distinct()
        .withColumn("route", route_label())
    )


def contested_labels(pairs: DataFrame) -> DataFrame:
    """(date, label) groups that two different (origin, destination) pairs share."""
    return (
        pairs.select("flight_date", "route", "origin", "destination")
        .distinct()
        .groupBy("flight_date", "route")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .where(F.col("pairs") > 1)
        .select("flight_date", "route")
    )


def _resolve_contested(cand: DataFrame, decided: DataFrame) -> DataFrame:
    """Accept or reject candidate loads that touch contested label groups.

    ``cand`` holds one row per (seq, flight_date, route, origin, destination):
    loads that pass their own checks, with the single pair they bring to each
    contested group. Returns (seq, ok). Decided loads always form a prefix of
    each group's loads, so a group's claim is the pair of its first accepted
    load, and a ready load is accepted iff it agrees with every claim.
    """
    cand = cut_lineage(cand)
    while True:
        undecided = cand.join(decided, "seq", "left_anti")
        if undecided.isEmpty():
            return decided
        first_open = undecided.groupBy("flight_date", "route").agg(F.min("seq").alias("first_open"))
        ready = (
            undecided.join(first_open, ["flight_date", "route"])
            .groupBy("seq")
            .agg(F.bool_and(F.col("seq") == F.col("first_open")).alias("ready"))
            .where("ready")
            .select("seq")
        )
        claims = (
            cand.join(decided.where("ok"), "seq")
            .select(
                "flight_date", "route",
                F.col("origin").alias("claim_origin"),
                F.col("destination").alias("claim_destination"),
            )
            .distinct()
        )
        verdict = (
            undecided.join(ready, "seq")
            .join(claims, ["flight_date", "route"], "left")
            .groupBy("seq")
            .agg(
                F.bool_and(
                    F.col("claim_origin").isNull()
                    | (
                        (F.col("claim_origin") == F.col("origin"))
                        & (F.col("claim_destination") == F.col("destination"))
                    )
                ).alias("ok")
            )
        )
        decided = cut_lineage(decided.unionByName(verdict))


def load_decisions(rows: DataFrame, prior_facts: DataFrame | None = None) -> DataFrame:
    """One row per load with its checks and verdict, in apply order.

    ``rows`` are staged rows; copies of a row (same ``row_id``) may be present
    and count once. ``prior_facts``, when given, is a fact
    table the loads are applied on top of; its route pairs hold their labels
    from the start (as a load with ``seq`` 0). Columns: load_id, seq,
    loaded_at, rows, repeated_keys, too_long, label_clash, accepted.
    """
    spark = rows.sparkSession
    base = in_apply_order(load_checks(rows)).withColumn("base_ok", (F.col("repeated_keys") == 0) & (F.col("too_long") == 0))
    base = stored_table(base)

    # Routes and days are few beside rows: contested groups are found first, and only their rows are told apart by load.
    routes = rows.where(F.col("load_id").isNotNull()).select("flight_date", "origin", "destination")
    if prior_facts is not None:
        routes = routes.unionByName(prior_facts.select("flight_date", "origin", "destination"))
    contested = stored_table(contested_labels(routes.distinct().withColumn("route", route_label())))
    of_contested = lambda legs: legs.withColumn("route", route_label()).join(contested, ["flight_date", "route"])
    pairs = route_pairs(of_contested(rows)).join(base.select("load_id", "seq", "base_ok"), "load_id")
    decided = spark.createDataFrame([], "seq int, ok boolean")
    if prior_facts is not None:
        prior = (
            of_contested(prior_facts)
            .select("flight_date", "origin", "destination", "route")
            .distinct()
            .select(
                F.lit(None).cast("long").alias("load_id"), "flight_date", "origin", "destination", "route",
                F.lit(0).alias("seq"), F.lit(True).alias("base_ok"),
            )
        )
        pairs = pairs.unionByName(prior)
        decided = spark.createDataFrame([(0, True)], "seq int, ok boolean")
    touches = cut_lineage(pairs)
    # A load bringing two different pairs to one contested group clashes with itself.
    self_clash = (
        touches.groupBy("seq", "flight_date", "route")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("seq")
        .distinct()
        .withColumn("self_clash", F.lit(True))
    )
    cand = touches.where("base_ok").join(self_clash, "seq", "left_anti").select(
        "seq", "flight_date", "route", "origin", "destination"
    )
    resolved = _resolve_contested(cand, decided)

    accepted = (
        base.join(self_clash, "seq", "left")
        .join(resolved, "seq", "left")
        .withColumn(
            "accepted",
            F.col("base_ok") & F.col("self_clash").isNull() & F.coalesce(F.col("ok"), F.lit(True)),
        )
    )
    # Whether a load would clash with the facts before it, accepted or not:
    # the first accepted load of each group claims the group's pair.
    accepted_seqs = accepted.where("accepted").select("seq")
    if prior_facts is not None:
        accepted_seqs = accepted_seqs.unionByName(spark.createDataFrame([(0,)], "seq int"))
    first_accepted = (
        touches.join(accepted_seqs, "seq")
        .groupBy("flight_date", "route")
        .agg(
            F.min("seq").alias("claim_seq"),
            F.min_by("origin", "seq").alias("claim_origin"),
            F.min_by("destination", "seq").alias("claim_destination"),
        )
    )
    later_clash = (
        touches.join(first_accepted, ["flight_date", "route"])
        .where(
            (F.col("claim_seq") < F.col("seq"))
            & ~(
                (F.col("claim_origin") == F.col("origin"))
                & (F.col("claim_destination") == F.col("destination"))
            )
        )
        .select("seq")
        .distinct()
        .withColumn("later_clash", F.lit(True))
    )
    return (
        accepted.join(later_clash, "seq", "left")
        .select(
            "load_id",
            "seq",
            "loaded_at",
            F.col("rows").cast("long").alias("rows"),
            "repeated_keys",
            "too_long",
            (F.col("self_clash").isNotNull() | F.col("later_clash").isNotNull()).alias("label_clash"),
            "accepted",
        )
    )
