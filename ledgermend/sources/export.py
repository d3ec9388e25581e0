"""The affected-records export: a Parquet review copy of a discovery result and its metrics."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgermend.sources.tables import committed_children, write_json

COPY_PREFIX = "copy-"


def new_copy_path(output_path: str) -> str:
    """A new copy folder under ``output_path``; names sort in the order the copies were made."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{output_path.rstrip('/')}/{COPY_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_copy(spark: SparkSession, output_path: str) -> str | None:
    """The current review copy under ``output_path``: the newest one whose write finished."""
    copies = [c for c in committed_children(spark, output_path) if c.rsplit("/", 1)[1].startswith(COPY_PREFIX)]
    return max(copies) if copies else None


def affected_export(affected: DataFrame, output_path: str, metrics_path: str | None = None) -> dict:
    """Write ``affected`` as the new review copy under ``output_path`` and report on it.

    Every export is a new folder under ``output_path``; the newest finished one supersedes
    the earlier copies (:func:`latest_copy`), which are left in place, because the library
    never deletes what a caller's folder already holds. The rows are found first and kept until they
    are written, so that both steps have a time of their own. ``passed`` is true when the copy holds
    at least one row. Metrics go to ``metrics_path`` when given, else to
    ``_metrics.json`` inside the copy (a name Parquet readers skip).
    """
    spark = affected.sparkSession
    copy = new_copy_path(output_path)
    started = time.monotonic()
    found = affected.persist()
    try:
        rows = found.count()
        discovered = time.monotonic()
        found.write.mode("errorifexists").parquet(copy)
        written = time.monotonic()
    finally:
        found.unpersist()
    metrics = {
        "rows": rows,
        "discovery_ms": round((discovered - started) * 1000.0, 3),
        "write_ms": round((written - discovered) * 1000.0, 3),
        "partitions": spark.read.parquet(copy).rdd.getNumPartitions(),
        "output_path": output_path,
        "copy_path": copy,
        "passed": rows > 0,
    }
    write_json(spark, metrics_path or f"{copy}/_metrics.json", metrics)
    return metrics
