"""Undo a finished repair job as a whole, for a repair that itself was wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.operators import jobs as job_ops
from ledgermend.operators.repair import RepairRefused, as_ledger_rows
from ledgermend.plans.store import RepairStore, refuse_dry_run
from ledgermend.schemas import PAYMENT_COLUMNS, UNFINISHED_STATES

RESTORED = {"fee_bps": "feeBps", "fee_cents": "feeCents", "merchant_net_cents": "merchantNetCents"}


def reversed_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each applied item with its payment after the reversal: restored, or unchanged if it was written since."""
    current = payments.select("payment_id", *RESTORED, "row_version").dropDuplicates(["payment_id"])
    untouched = F.col("row_version") == F.col("expected_row_version") + 1
    found = items.filter(F.col("state") == "APPLIED").select(
        "job_id", "payment_id", "expected_row_version", "before_image", "after_image", "attempt_count").dropDuplicates(
        ["job_id", "payment_id"]).join(current, "payment_id", "left").withColumn("_undo", F.coalesce(untouched, F.lit(False)))
    return found.select(
        "job_id", "payment_id", F.when(F.col("_undo"), "ROLLED_BACK").otherwise("CONFLICT").alias("state"),
        *[F.when(F.col("_undo"), F.col(f"before_image.{field}")).otherwise(F.col(c)).alias(c)
          for c, field in RESTORED.items()],
        F.when(F.col("_undo"), F.col("row_version") + 1).otherwise(F.col("row_version")).alias("row_version"),
        (F.col("after_image.feeCents") - F.col("before_image.feeCents")).alias("delta"), "attempt_count")


def undo_legs(undone: DataFrame, ledger: DataFrame, job_id: str) -> DataFrame:
    """Two legs per restored payment that take back the repair's, without those the job has already."""
    legs = undone.select("payment_id", F.lit("ROLLBACK").alias("entry_kind"), F.col("job_id").alias("repair_job_id"),
                         F.inline(F.array(
                             F.struct(F.lit("PLATFORM_FEE").alias("account"), (-F.col("delta")).alias("amount_cents")),
                             F.struct(F.lit("MERCHANT").alias("account"), F.col("delta").alias("amount_cents")))))
    present = ledger.filter((F.col("repair_job_id") == F.lit(job_id)) & (F.col("entry_kind") == "ROLLBACK"))
    return legs.join(present.select("payment_id", "account"), ["payment_id", "account"], "left_anti")


def reverse_job(store: RepairStore, job_id: str, worker: str = "spark-reversal") -> DataFrame:
    """Reverse the job's applied items and write all that follows, as one more attempt of the job.

    The outcomes are stored first and everything else derives from them. The status comes last
    and makes the attempt count, so one that was stopped changes nothing and can be run again.
    """
    header = store.jobs().filter(F.col("job_id") == F.lit(job_id)).first()
    if header is None:
        raise RepairRefused(f"unknown repair job {job_id}")
    refuse_dry_run(header)
    stamp = dt.datetime.now(dt.timezone.utc)
    now = F.lit(stamp).cast("timestamp")
    items = store.items().filter(F.col("job_id") == F.lit(job_id))
    folder = store.new_attempt_dir()
    attempt = int(folder.rsplit("/", 1)[1])
    result = store.write(reversed_items(items, store.payments()), f"{folder}/reversal")
    undone = result.filter(F.col("state") == "ROLLED_BACK")

    kept = [c for c in PAYMENT_COLUMNS if c not in (*RESTORED, "row_version", "updated_at")]
    payments = store.payments().select(*kept).dropDuplicates(["payment_id"]).join(
        undone.select("payment_id", *RESTORED, "row_version"), "payment_id").withColumn("updated_at", now)
    was_undone = F.col("state") == "ROLLED_BACK"
    audit = result.select("job_id", "payment_id", F.when(was_undone, "ITEM_REVERSED").otherwise(
        "CONCURRENT_WRITE_CONFLICT").alias("action"), F.to_json(F.struct(
            F.when(was_undone, -F.col("delta")).alias("feeDeltaCents"))).alias("details"))
    store.write_all([
        (payments.select(*PAYMENT_COLUMNS, F.lit(attempt).alias("attempt")), f"{folder}/payments"),
        (as_ledger_rows(undo_legs(undone, store.ledger(), job_id), now), f"{folder}/ledger"),
        (undone.select("job_id", "payment_id", "state", F.lit(None).cast("string").alias("error"), "attempt_count",
                       F.lit(worker).alias("worker_id"), now.alias("claimed_at"), now.alias("completed_at"),
                       F.lit(attempt).alias("attempt")), f"{folder}/items"),
        (job_ops.as_audit_log(audit, job_ops.next_audit_base(store.audit()), worker, now), f"{folder}/audit"),
    ])
    left = items.agg(F.count_if(F.col("state").isin(*UNFINISHED_STATES)).alias("unfinished"),
                     F.count_if(F.col("state") == "CONFLICT").alias("conflicts"),
                     F.count_if(F.col("state") == "ROLLED_BACK").alias("rollbacks")).first()
    status = ("FAILED" if left["unfinished"] else "COMPLETED_WITH_CONFLICTS" if left["conflicts"]
              else "ROLLED_BACK" if left["rollbacks"] or not undone.isEmpty() else "COMPLETED")
    store.spark.createDataFrame(
        [(job_id, status, header["started_at"], stamp, attempt)],
        "job_id string, status string, started_at timestamp, completed_at timestamp, attempt int",
    ).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/status")
    return result.select("job_id", "payment_id", "state", *RESTORED, "row_version")


REPAIR_REVERSAL_SQL = """
WITH i AS (
  SELECT DISTINCT job_id, payment_id, expected_row_version, before_image AS b FROM repair_items
  WHERE state = 'APPLIED' AND job_id = (SELECT job_id FROM repair_jobs WHERE status = 'COMPLETED_WITH_CONFLICTS')),
m AS (
  SELECT i.*, p.fee_bps, p.fee_cents, p.merchant_net_cents, p.row_version,
         coalesce(p.row_version = expected_row_version + 1, false) AS undo
  FROM i LEFT JOIN (SELECT DISTINCT payment_id, fee_bps, fee_cents, merchant_net_cents, row_version FROM payments) p
    ON p.payment_id = i.payment_id)
SELECT job_id, payment_id, CASE WHEN undo THEN 'ROLLED_BACK' ELSE 'CONFLICT' END AS state,
       CASE WHEN undo THEN b.feeBps ELSE fee_bps END AS fee_bps,
       CASE WHEN undo THEN b.feeCents ELSE fee_cents END AS fee_cents,
       CASE WHEN undo THEN b.merchantNetCents ELSE merchant_net_cents END AS merchant_net_cents,
       CASE WHEN undo THEN row_version + 1 ELSE row_version END AS row_version
FROM m
"""
