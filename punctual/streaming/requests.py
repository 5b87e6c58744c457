"""Streaming request-latency windows from service log lines.

Each micro-batch adds its request lines to the sink. A window is emitted once the
stream has passed its end by an allowance; when later lines fall into it, it is
emitted again with values over all its lines. A line collected twice (same service
and text) counts once, however far apart the copies arrive. The newest row of a
window holds. Lines are filed by the hour in which their window starts, and a batch
reads only the hours whose windows it touches or makes due.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctual.operators.requests import request_windows
from punctual.sources.logs import SERVICE_LOGS_SCHEMA, parse_log_lines
from punctual.streaming.sink import advance_clock, all_rows, clock_at, file_rows, filed_rows, latest_rows, write_batch


def log_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(SERVICE_LOGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(
        landing_dir
    )


LINES = "kind string, service string, path string, event_ts timestamp_ntz, status int, duration_ms long, digest string"


def _window_start(minutes: int) -> Column:
    return F.window("event_ts", f"{minutes} minutes")["start"]


def _emit(spark: SparkSession, sink_dir: str, batch_id: int, wanted: Callable[[str], bool], chosen: Column, minutes: int, part: int) -> None:
    """Write the ``chosen`` windows (by ``start`` and the ``last`` batch that added to them) of the ``wanted`` hours."""
    lines = filed_rows(spark, f"{sink_dir}/lines", LINES, batch_id, wanted).withColumn("start", _window_start(minutes))
    windows = lines.groupBy("start").agg(F.max("batch_id").alias("last")).where(chosen)
    counted = lines.join(windows.select("start"), "start", "left_semi").dropDuplicates(["service", "digest"])
    write_batch(request_windows(counted, minutes), f"{sink_dir}/windows", part)


def _last_due(clock: datetime | None, allowance: int, minutes: int) -> datetime:
    """The latest start of a window that the stream has passed by the allowance."""
    return datetime(1, 1, 1) if clock is None else clock - timedelta(minutes=minutes + allowance)


def _hour(moment: datetime) -> str:
    return moment.isoformat()[:13]


def start_request_windows(logs: DataFrame, sink_dir: str, checkpoint_dir: str, allowance: int = 10,
                          minutes: int = 5, available_now: bool = True) -> StreamingQuery:
    """Write windows of ``minutes`` to ``sink_dir/windows`` once the stream is ``allowance`` minutes past their end."""
    ends = parse_log_lines(logs).where(F.col("kind") == "request_end")
    kept = ends.select("kind", "service", "path", "event_ts", "status", "duration_ms", F.md5("line").alias("digest"))

    def add(batch: DataFrame, batch_id: int) -> None:
        hour = F.translate(F.substring(_window_start(minutes).cast("string"), 1, 13), " ", "T")
        hours = set(file_rows(batch, f"{sink_dir}/lines", batch_id, hour))
        clock, before = advance_clock(batch.select("event_ts"), f"{sink_dir}/clock", batch_id)
        due, due_before = _last_due(clock, allowance, minutes), _last_due(before, allowance, minutes)
        wanted = lambda period: period in hours or _hour(due_before) <= period <= _hour(due)
        chosen = (F.col("start") <= F.lit(due)) & ((F.col("last") == batch_id) | (F.col("start") > F.lit(due_before)))
        _emit(batch.sparkSession, sink_dir, batch_id, wanted, chosen, minutes, batch_id)

    writer = kept.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def close_windows(spark: SparkSession, sink_dir: str, allowance: int = 10, minutes: int = 5) -> None:
    """Emit the windows still open when a stream has ended for good."""
    last = all_rows(spark, f"{sink_dir}/clock").agg(F.max("batch_id")).first()[0]
    due = _last_due(clock_at(spark, f"{sink_dir}/clock", last), allowance, minutes)
    _emit(spark, sink_dir, last, lambda period: period >= _hour(due), F.col("start") > F.lit(due), minutes, last + 1)


def latest_windows(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every window as it was last emitted."""
    return latest_rows(spark, f"{sink_dir}/windows", ["window_start", "service", "path"])
