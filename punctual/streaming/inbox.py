"""Streaming ingestion of flight CSV files dropped into an inbox folder.

The stream is driven by upload records (one row per uploaded file, as the
upload endpoint writes them); each micro-batch reads the text of its uploads'
files and judges every file whole by the loader's rules (see
:mod:`punctual.sources.uploads`). Driving by records rather than by file
listing matters for empty uploads: file sources skip zero-length files, but
an empty upload still needs its rejection receipt.

The stream's checkpoint records which upload records were processed, so an
upload is ingested once even across restarts; a replayed micro-batch
rewrites its own receipts. Accepted files replace the staging table in
upload order; rejected files' failing lines go to a quarantine folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctual.sources import uploads
from punctual.streaming.sink import write_batch


def upload_record_stream(spark: SparkSession, records_dir: str) -> DataFrame:
    """Upload records landing as parquet files.

    A batch takes all that have landed: every upload is judged by itself, and their
    texts are read by many tasks, so waiting uploads cost one batch instead of many.
    """
    return spark.readStream.schema(uploads.UPLOAD_FILES_SCHEMA).parquet(records_dir)


def lines_of_uploads(uploaded: DataFrame, inbox_dir: str) -> DataFrame:
    """Lines of the given uploads' files as (upload_id, line_no, line); reads their folders ``upload_id=N`` alone."""
    folders = [f"{inbox_dir}/upload_id={r['upload_id']}" for r in uploaded.select("upload_id").distinct().collect()]
    return uploads.read_csv_lines(uploaded.sparkSession, *folders).select(
        F.regexp_extract("file_path", "/upload_id=([0-9]+)/", 1).cast("long").alias("upload_id"), "line_no", "line"
    )


def start_inbox_ingest(records: DataFrame, lines_for: Callable[[DataFrame], DataFrame], out_dir: str,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Ingest the uploads of each micro-batch; ``lines_for`` returns the lines of given uploads."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        meta = batch.select("upload_id", "file_name", "uploaded_at")
        lines = lines_for(meta.select("upload_id"))
        receipts = uploads.ingest_receipts(meta, lines)
        write_batch(receipts, f"{out_dir}/receipts", batch_id)
        accepted = meta.join(receipts.where(F.col("status") == "OK"), "upload_id", "left_semi")
        last = accepted.agg(F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("upload_id"))
        if last.first()["upload_id"] is not None:
            typed = uploads.typed_rows(lines.join(last, "upload_id", "left_semi"), empty_as_null=False)
            uploads.staged_from_upload(typed).write.mode("overwrite").parquet(f"{out_dir}/staging")
        rejected = receipts.where(F.col("status") == "REJECTED").select("upload_id")
        write_batch(
            uploads.quarantined_lines(lines.join(rejected, "upload_id", "left_semi"), empty_as_null=False),
            f"{out_dir}/quarantine",
            batch_id,
        )

    writer = records.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
