"""Jobs over the staged flight-leg history, each a function of (spark, data_dir).

``data_dir`` is a folder holding ``staged_legs.parquet``. Jobs that publish
tables write them under a fresh folder of the shared checkpoint folder and
return what they read back; the analytic jobs work on the fact table built
from the history in the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.delays import arr_delay_minutes, dep_delay_minutes, on_time_flag
from punctual.operators import changes, kpis, models, network, quality, tails
from punctual.operators.facts import build_facts, upsert
from punctual.operators.loads import load_decisions
from punctual.plans.transform import TransformJob, fold_loads
from punctual.schemas import LEG_KEY, TIMESTAMPS
from punctual.session import cut_lineage, new_work_dir, stored_table
from punctual.sources.staged import distinct_rows, read_staged, rows_with_copies
from punctual.sources.tables import VersionedStore


def staged_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/staged_legs.parquet"


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged rows (copies of a row_id counted once)."""
    return distinct_rows(read_staged(spark, staged_path(data_dir)))


def staged_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows as delivered, copies included; the transform counts copies once itself."""
    return read_staged(spark, staged_path(data_dir))


def final_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after every staged load, built in one plan."""
    rows = staged_raw(spark, data_dir)
    return build_facts(rows, stored_table(load_decisions(rows)))


def published_build(spark: SparkSession, data_dir: str) -> TransformJob:
    """Run the transform over the whole staged history into a fresh table store."""
    job = TransformJob(spark, VersionedStore(spark, new_work_dir(spark, "tables")))
    job.run(staged_raw(spark, data_dir))
    return job


# --- the fact table and its published KPIs -------------------------------------------------


def fact_leg_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every staged load in order and return the published fact table."""
    return published_build(spark, data_dir).facts()


def route_day_delay_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-day delay KPI table after the whole history."""
    return kpis.route_day_kpi(final_facts(spark, data_dir))


def airport_day_on_time_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-day on-time KPI table after the whole history."""
    return kpis.airport_day_kpi(final_facts(spark, data_dir))


def transform_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per transform run (one run per staged load)."""
    return published_build(spark, data_dir).runs().drop("version")


DEFAULT_DAY = "2026-03-15"


def facts_of_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """One day's facts. Loads are judged whole, but only that day's rows are folded."""
    rows = staged_raw(spark, data_dir)
    decisions = stored_table(load_decisions(rows))
    return build_facts(rows.where(F.col("flight_date") == F.lit(dt.date.fromisoformat(day))), decisions)


def delay_by_route_for_date(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Serve one day's route KPI rows, worst mean delay first."""
    return kpis.delay_by_route_for_date(kpis.route_day_kpi(facts_of_day(spark, data_dir, day)), day)


def on_time_by_airport_for_date(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Serve one day's airport KPI rows, best on-time share first."""
    return kpis.on_time_by_airport_for_date(kpis.airport_day_kpi(facts_of_day(spark, data_dir, day)), day)


def kpi_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both KPI tables as JSON records, also written as JSON files per kpi and date."""
    job = published_build(spark, data_dir)
    records = kpis.kpi_json_records(job.route_kpi(), job.airport_kpi())
    out = new_work_dir(spark, "kpi-json")
    (
        records.select("kpi", "flight_date", F.col("record").alias("value"))
        .repartition("kpi", "flight_date")
        .write.mode("overwrite")
        .partitionBy("kpi", "flight_date")
        .text(out)
    )
    back = spark.read.text(out).select(
        "kpi", F.col("flight_date").cast("date").alias("flight_date"), F.col("value").alias("record")
    )
    return back.select(
        "kpi",
        "flight_date",
        F.coalesce(
            F.get_json_object("record", "$.route"), F.get_json_object("record", "$.airport")
        ).alias("item"),
        "record",
    )


# --- analytics over the final facts ---------------------------------------------------------


def arrival_delay_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.arrival_delay_route_day(final_facts(spark, data_dir))


def airline_day_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.airline_day_on_time(final_facts(spark, data_dir))


def route_month_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.route_month_delay(final_facts(spark, data_dir))


def origin_hour_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.origin_hour_delay(final_facts(spark, data_dir))


def worst_routes_top5_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.worst_routes_top_k(kpis.route_day_kpi(final_facts(spark, data_dir)), 5)


def route_delay_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.route_delay_rolling(final_facts(spark, data_dir), 7)


def airport_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.airport_daily_rank(kpis.airport_day_kpi(final_facts(spark, data_dir)))


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, fact legs against the flights of both published KPI tables."""
    job = published_build(spark, data_dir)
    return kpis.kpi_reconciliation(job.facts(), job.route_kpi(), job.airport_kpi())


def delay_histogram_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.delay_histogram_by_origin(final_facts(spark, data_dir))


def on_time_rollup_airline_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.on_time_rollup_airline_origin(final_facts(spark, data_dir))


def extreme_delay_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.extreme_delay_legs(final_facts(spark, data_dir))


def approx_route_day_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p90 per route-day from a fixed-size sketch, flights exact."""
    return kpis.approx_route_day_p90(final_facts(spark, data_dir))


# --- load history: as of a time, one batch, incremental refresh, change capture --------------


def _wall_clock(moment: str):
    """A zone-less timestamp literal; a malformed moment is an error."""
    dt.datetime.fromisoformat(moment)
    return F.lit(moment).cast("timestamp_ntz")


def fact_as_of_time(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """The fact table as it stood after the loads staged before ``as_of``.

    A load's verdict depends only on earlier loads, so the verdicts of the
    whole history restricted to the earlier loads are the verdicts of the
    shorter history.
    """
    moment = _wall_clock(as_of)
    rows = staged_raw(spark, data_dir)
    decisions = stored_table(load_decisions(rows)).where(F.col("loaded_at") < moment)
    return build_facts(rows, decisions)


def fact_upsert_single_batch(spark: SparkSession, data_dir: str, cutoff: str = "2026-04-01 00:00:00",
                             month: str = "2026-03") -> DataFrame:
    """Upsert one batch (later loads' legs of one month, latest version each) into the facts before ``cutoff``.

    The number of inserted plus updated rows is written to the shared folder.
    """
    moment = _wall_clock(cutoff)
    rows = staged_raw(spark, data_dir)
    decisions = stored_table(load_decisions(rows))
    existing = build_facts(rows, decisions.where(F.col("loaded_at") < moment))
    later = decisions.where(F.col("loaded_at") >= moment).select("load_id")
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    candidates = rows.where((F.col("flight_date") >= F.lit(start)) & (F.col("flight_date") < F.lit(end))).join(
        later, "load_id", "left_semi"
    )
    batch = candidates.groupBy(*LEG_KEY).agg(
        *[F.max_by(c, F.struct("created_at", "row_id")).alias(c) for c in TIMESTAMPS]
    )
    batch = cut_lineage(batch)
    report = batch.agg(F.count(F.lit(1)).alias("upserted_rows"))
    report.write.mode("overwrite").parquet(new_work_dir(spark, "upsert-report"))
    return upsert(existing, batch)


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the KPI tables for the dates of the last accepted load only.

    Builds and publishes the tables from every load before the last accepted
    one, then publishes a version with that load, which computes KPIs for the
    dates it touches only. Returns the refreshed rows.
    """
    rows = staged_raw(spark, data_dir)
    decisions = stored_table(load_decisions(rows))
    last = decisions.where("accepted").agg(F.max("seq")).first()[0]
    job = TransformJob(spark, VersionedStore(spark, new_work_dir(spark, "tables")))
    last_load = decisions.where(F.col("seq") == last).select("load_id")
    job.run(rows.join(last_load, "load_id", "left_anti").join(
        decisions.where(F.col("seq") < last).select("load_id"), "load_id", "left_semi"))
    return refresh_kpis_for_load(job, rows.join(last_load, "load_id", "left_semi"))


def refresh_kpis_for_load(job: TransformJob, load_rows: DataFrame) -> DataFrame:
    """Apply one load as a new published version and return the KPI rows of the dates it touches."""
    dates = cut_lineage(load_rows.select("flight_date").distinct())
    job.run(load_rows)
    r = job.route_kpi().join(dates, "flight_date", "left_semi")
    a = job.airport_kpi().join(dates, "flight_date", "left_semi")
    return r.select(
        F.lit("route").alias("kpi"), "flight_date", F.col("route").alias("item"),
        F.col("flights").alias("value_a"),
        F.col("avg_dep_delay_min").alias("value_b"),
        F.col("p90_dep_delay_min").alias("value_c"),
    ).unionByName(
        a.select(
            F.lit("airport").alias("kpi"), "flight_date", F.col("airport").alias("item"),
            F.col("flights").alias("value_a"),
            F.col("on_time_pct").cast("decimal(10,2)").alias("value_b"),
            F.lit(None).cast("decimal(10,2)").alias("value_c"),
        )
    )


def fact_change_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load: legs inserted, updated and updated with a changed delay.

    The change rows are published beside the fact table by the transform job.
    """
    job = published_build(spark, data_dir)
    per_load = job.changes().groupBy("load_id").agg(
        F.count_if(F.col("change") == "insert").alias("inserted"),
        F.count_if(F.col("change") == "update").alias("updated"),
        F.count_if("delay_changed").alias("delay_changed"),
    )
    accepted = job.ledger().where(F.col("status") == "success").select("load_id")
    return accepted.join(per_load, "load_id", "left").fillna(0, ["inserted", "updated", "delay_changed"])


def kpi_change_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load: route-day KPI rows created and rows whose figures changed."""
    rows = staged_raw(spark, data_dir)
    folded = fold_loads(rows)
    per_seq = changes.route_kpi_change_per_load(folded.versions)
    accepted = folded.decisions.where("accepted").select("seq", "load_id")
    return accepted.join(per_seq, "seq", "left").select(
        "load_id",
        F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
        F.coalesce("changed_rows", F.lit(0)).alias("changed_rows"),
    )


# --- staging quality and history -------------------------------------------------------------


def load_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the transform would accept each staged load, and why not."""
    rows = staged_raw(spark, data_dir)
    return load_decisions(rows).select(
        "load_id", "rows", "repeated_keys", "too_long", "label_clash", "accepted"
    )


def staged_repeated_leg_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_leg_keys(staged_rows(spark, data_dir))


def column_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values over their length limit. The rows holding them are quarantined in the shared folder."""
    out = new_work_dir(spark, "over-limit-quarantine")
    quality.over_limit_rows(staged_rows(spark, data_dir)).write.mode("overwrite").parquet(out)
    return quality.column_limit_violations(read_staged(spark, out))


def route_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.route_label_collisions(staged_rows(spark, data_dir))


def leg_delay_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes and on-time flag for every distinct staged row."""
    return staged_rows(spark, data_dir).select(
        "row_id",
        dep_delay_minutes().alias("dep_delay_min"),
        arr_delay_minutes().alias("arr_delay_min"),
        on_time_flag(dep_delay_minutes()).alias("on_time"),
    )


def staged_row_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_with_copies(read_staged(spark, staged_path(data_dir)))


def latest_leg_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tails.latest_leg_versions(staged_rows(spark, data_dir))


def leg_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.leg_version_history(staged_rows(spark, data_dir))


def late_leg_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_leg_versions(staged_rows(spark, data_dir))


def missing_times_by_airline_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_times_by_airline_day(staged_rows(spark, data_dir))


# --- aircraft rotations -----------------------------------------------------------------------


def tail_rotation_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    return tails.rotation_pairs(tails.latest_leg_versions(staged_rows(spark, data_dir)))


def tail_turn_buffer_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where tight turns spread delay: scheduled turn time and knock-on delay per airport."""
    return tails.turn_buffer_by_airport(tails.latest_leg_versions(staged_rows(spark, data_dir)))


def tail_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return tails.daily_utilization(tails.latest_leg_versions(staged_rows(spark, data_dir)))


def approx_distinct_tails_per_origin_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tails.approx_distinct_tails(tails.latest_leg_versions(staged_rows(spark, data_dir)))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return tails.delay_propagation(tails.latest_leg_versions(staged_rows(spark, data_dir)))


# --- the route network --------------------------------------------------------------------------


def route_network_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest legs from the busiest origin to every reachable airport."""
    facts = cut_lineage(final_facts(spark, data_dir).select("origin", "destination"))
    return network.hops_from(network.route_edges(facts), network.busiest_origin(facts))


def airport_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into connected parts of the undirected route network."""
    return network.connected_components(cut_lineage(network.route_edges(final_facts(spark, data_dir))))


def airport_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports over the leg-weighted route network."""
    return network.pagerank(cut_lineage(network.route_edges(final_facts(spark, data_dir))))


# --- models and monitoring ----------------------------------------------------------------------


def departure_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.departure_delay_regression(final_facts(spark, data_dir))


def on_time_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.on_time_classifier(final_facts(spark, data_dir))


def route_day_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.route_day_anomalies(final_facts(spark, data_dir))


def route_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.route_delay_forecast(final_facts(spark, data_dir))


def transform_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written and duration of each step of the transform run over the staged history."""
    return published_build(spark, data_dir).step_log()
