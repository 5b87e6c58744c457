"""Operational reports from parsed service log events: runs, steps and HTTP requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.running import with_running_max
from punctual.session import cut_lineage
from punctual.sources.logs import error_cause


def transform_step_timings(events: DataFrame) -> DataFrame:
    """Rows and durations of transform steps per run id, env and step."""
    ends = events.where((F.col("service") == "transform-service") & (F.col("kind") == "step_end"))
    return ends.groupBy("job_run_id", "env", "step").agg(
        F.count(F.lit(1)).alias("ends"),
        F.sum(F.when(F.col("rows") >= 0, F.col("rows"))).alias("rows_total"),
        F.count_if(F.col("rows") == -1).alias("unknown_rows"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def step_log_check(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Match a table of finished steps with the step_end log lines per run id, env and step.

    Both sides are stacked and grouped once, so a key missing on one side, or
    NULL in part, needs no special join.
    """
    key = ["job_run_id", "env", "step"]
    ends = events.where((F.col("service") == "transform-service") & (F.col("kind") == "step_end"))
    both = entries.select(*key, "rows", "duration_ms", F.lit(True).alias("stored")).unionByName(
        ends.select(*key, "rows", "duration_ms", F.lit(False).alias("stored"))
    )
    stored, known = F.col("stored"), F.coalesce(F.col("rows") >= 0, F.lit(False))
    verdict = (
        F.when(F.col("logged_ends") == 0, "not_logged")
        .when(F.col("table_ends") == 0, "not_in_table")
        .when(F.col("table_ends") != F.col("logged_ends"), "ends_differ")
        .when(F.col("unknown") > 0, "rows_unknown")
        .when(F.col("table_rows") != F.col("logged_rows"), "rows_differ")
        .otherwise("match")
    )
    return (
        both.groupBy(*key)
        .agg(
            F.count_if(stored).alias("table_ends"),
            F.count_if(~stored).alias("logged_ends"),
            F.sum(F.when(stored & known, F.col("rows"))).alias("table_rows"),
            F.sum(F.when(~stored & known, F.col("rows"))).alias("logged_rows"),
            F.sum(F.when(stored, F.col("duration_ms"))).alias("table_ms"),
            F.sum(F.when(~stored, F.col("duration_ms"))).alias("logged_ms"),
            F.count_if(~known).alias("unknown"),
        )
        .withColumn("verdict", verdict)
        .drop("unknown")
    )


def transform_run_outcomes(events: DataFrame) -> DataFrame:
    """Starts, successes and failures per run id, with the last failure time."""
    t = events.where(F.col("service") == "transform-service")
    kind = F.col("kind")
    return t.groupBy("job_run_id").agg(
        F.count_if(kind == "transform_start").alias("starts"),
        F.count_if(kind == "transform_success").alias("successes"),
        F.count_if(kind == "transform_failed").alias("failures"),
        F.max(F.when(kind == "transform_failed", F.col("event_ts"))).alias("last_failure_ts"),
        F.sum(F.when(kind == "transform_end", F.col("duration_ms"))).alias("total_ms"),
    )


def request_latency_by_path_day(events: DataFrame) -> DataFrame:
    """Daily request volume, error counts and exact latency percentiles per service and path.

    ``percentile`` keeps a count per distinct duration, exact and mergeable
    across partial aggregates.
    """
    ends = events.where(F.col("kind") == "request_end")
    return ends.groupBy(F.to_date("event_ts").alias("day"), "service", "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 500).alias("errors"),
        F.count_if((F.col("status") >= 400) & (F.col("status") <= 499)).alias("client_errors"),
        F.percentile("duration_ms", F.lit(0.5)).alias("p50_ms"),
        F.percentile("duration_ms", F.lit(0.95)).alias("p95_ms"),
    )


def request_trace_pairs(events: DataFrame) -> DataFrame:
    """Each request's start line joined to its end line by request id.

    Both sides are first reduced to one row per request id, so the join is
    one-to-one; a shared request id cannot multiply rows.
    """
    starts = (
        events.where(F.col("kind") == "request_start")
        .groupBy("request_id")
        .agg(
            F.min_by(
                F.struct("service", "event_ts", "correlation_id", "path", "http_method", "client_ip", "content_length", "env"),
                F.struct("event_ts", "log_id"),
            ).alias("s")
        )
    )
    ends = (
        events.where(F.col("kind") == "request_end")
        .groupBy("request_id")
        .agg(F.min_by(F.struct("event_ts", "status", "duration_ms"), F.struct("event_ts", "log_id")).alias("e"))
    )
    return starts.join(ends, "request_id", "left").select(
        "request_id",
        F.col("s.service").alias("service"),
        F.col("s.event_ts").alias("start_ts"),
        F.col("e.event_ts").alias("end_ts"),
        F.col("e.status").alias("status"),
        F.col("e.duration_ms").alias("duration_ms"),
        F.col("s.correlation_id").alias("correlation_id"),
        F.col("s.path").alias("path"),
        F.col("s.http_method").alias("http_method"),
        F.col("s.client_ip").alias("client_ip"),
        F.col("s.content_length").alias("content_length"),
        F.col("s.env").alias("env"),
    )


# Endpoints that serve the KPI tables.
KPI_PATHS = ["/kpis/delay-by-route", "/kpis/on-time-by-airport"]


def kpi_staleness(traces: DataFrame, events: DataFrame) -> DataFrame:
    """Per day and KPI endpoint, how old the tables were when successful requests read them.

    The age is the time since the environment's last successful transform run; a run
    counts for reads of the same moment. Reads are followed minute by minute, and only
    the last run is carried on, so no task holds an environment's whole history.
    """
    place = F.coalesce(F.concat(F.lit("="), "env"), F.lit("")).alias("place")
    served = traces.where((F.col("status") == 200) & F.col("path").isin(KPI_PATHS)).select(
        place, F.col("start_ts").alias("at"), "path", F.lit(None).cast("timestamp_ntz").alias("run_ts"), F.lit(1).alias("reads")
    )
    runs = events.where((F.col("kind") == "transform_success") & F.col("env").isNotNull()).select(
        place, F.col("event_ts").alias("at"), F.lit(None).cast("string").alias("path"), F.col("event_ts").alias("run_ts"), F.lit(0).alias("reads")
    )
    minute = F.coalesce(F.date_trunc("minute", "at").cast("string"), F.lit(""))
    timeline = served.unionByName(runs).withColumn("minute", minute)
    age = F.timestamp_diff("MICROSECOND", F.col("last_run"), F.col("at")) / 60_000_000
    return (
        with_running_max(timeline, ["place"], "minute", ["at", "reads"], "run_ts", "last_run")
        .where("reads > 0")
        .groupBy(F.to_date("at").alias("day"), "path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(age.isNull()).alias("unknown_age"),
            F.avg(age).alias("avg_age_min"),
            F.max(age).alias("max_age_min"),
        )
    )


def transform_outages(traces: DataFrame, events: DataFrame) -> DataFrame:
    """Per environment the periods in which transform runs kept failing: causes, recovery, and KPI reads served meanwhile.

    An outage lasts from its first failure to the next success, so all failures since
    the same last success belong together. Failures come before a success of the same time.
    """
    place = F.coalesce(F.concat(F.lit("="), "env"), F.lit("")).alias("place")
    failed, succeeded = (F.col("kind") == kind for kind in ("transform_failed", "transform_success"))
    moments = (
        events.where((F.col("service") == "transform-service") & F.col("event_ts").isNotNull() & (failed | succeeded))
        .groupBy(place, "env", F.col("event_ts").alias("at"))
        .agg(
            F.count_if(failed).alias("failures"),
            F.collect_set(F.when(failed, error_cause(F.col("line")))).alias("causes"),
            F.max(F.when(succeeded, F.col("event_ts"))).alias("success"),
        )
        .withColumn("day", F.to_date("at"))
    )
    since = with_running_max(moments, ["place"], "day", ["at"], "success", "last_success", current=False)
    outages = cut_lineage(
        since.groupBy("place", "env", "last_success")
        .agg(
            F.min(F.when(F.col("failures") > 0, F.col("at"))).alias("failed_from"),
            F.min("success").alias("recovered_at"),
            F.sum("failures").alias("failures"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("causes")))).alias("causes"),
        )
        .where("failures > 0")
        .drop("last_success")
    )
    served = traces.where((F.col("status") == 200) & F.col("path").isin(KPI_PATHS) & F.col("start_ts").isNotNull())
    timeline = (
        served.select(place, F.col("start_ts").alias("at"), F.lit(None).cast("timestamp_ntz").alias("started"), F.lit(1).alias("reads"))
        .unionAll(outages.select("place", "failed_from", "failed_from", F.lit(0)))
        .withColumn("day", F.to_date("at"))
    )
    # A read at the very start of an outage belongs to it, so outages (no reads) come first.
    latest = with_running_max(timeline, ["place"], "day", ["at", "reads"], "started", "failed_from").where("reads > 0")
    old = latest.join(outages.select("place", "failed_from", "recovered_at"), ["place", "failed_from"])
    old = old.where(F.col("recovered_at").isNull() | (F.col("at") < F.col("recovered_at"))).groupBy("place", "failed_from").agg(F.count(F.lit(1)).alias("old_reads"))
    return outages.join(old, ["place", "failed_from"], "left").select(
        "env", "failed_from", "recovered_at", "failures", "causes", F.coalesce("old_reads", F.lit(0)).cast("long").alias("old_reads")
    )


def correlation_fanout(traces: DataFrame) -> DataFrame:
    """Correlation ids carried by two or more requests, with their spread."""
    return (
        traces.where(F.col("correlation_id").isNotNull())
        .groupBy("correlation_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("client_ip").alias("clients"),
            F.count_distinct("service").alias("services"),
            F.min("start_ts").alias("first_ts"),
            F.max("start_ts").alias("last_ts"),
        )
        .where(F.col("requests") >= 2)
    )


def ingest_upload_requests_daily(traces: DataFrame) -> DataFrame:
    """Daily uploads seen by the ingestion endpoint: count, failures, unfinished, bytes."""
    uploads = traces.where((F.col("path") == "/ingest/flights") & (F.col("http_method") == "POST"))
    return uploads.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_if(F.col("status") >= 400).alias("failed"),
        F.count_if(F.col("end_ts").isNull()).alias("unfinished"),
        F.coalesce(F.sum(F.when(F.col("content_length") >= 0, F.col("content_length"))), F.lit(0)).alias("bytes"),
    )


def request_windows(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Tumbling windows of request counts, errors and max latency per service and path."""
    ends = events.where(F.col("kind") == "request_end")
    w = F.window("event_ts", f"{minutes} minutes")
    return ends.groupBy(w.alias("w"), "service", "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 500).alias("errors"),
        F.max("duration_ms").alias("max_ms"),
    ).select(F.col("w.start").alias("window_start"), "service", "path", "requests", "errors", "max_ms")

