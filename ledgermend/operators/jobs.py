"""Repair-job bookkeeping: item states, job status, progress, claims, retries and audit rows.

All of these are aggregates over the items and audit tables. The per-job results are tiny,
but they are computed with partial aggregation over the whole tables, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.functions.scalars import scalar_of, side_by_side
from ledgermend.operators.checks import distinct_payments
from ledgermend.schemas import UNFINISHED_STATES


def item_state_counts(items: DataFrame, job_id: str | None = None) -> DataFrame:
    """Items per (job, state); states without items are absent."""
    if job_id is not None:
        items = items.filter(F.col("job_id") == F.lit(job_id))
    return items.groupBy("job_id", "state").agg(F.count(F.lit(1)).alias("items"))


ITEM_STATE_COUNTS_SQL = "SELECT job_id, state, count(*) AS items FROM repair_items GROUP BY job_id, state"


def _state_counts(items: DataFrame) -> DataFrame:
    state = F.col("state")
    return items.groupBy("job_id").agg(
        F.count_if(state.isin(*UNFINISHED_STATES)).alias("_unfinished"),
        F.count_if(state == "CONFLICT").alias("_conflicts"),
        F.count_if(state == "ROLLED_BACK").alias("_rollbacks"))


def _per_job(jobs: DataFrame, items: DataFrame) -> DataFrame:
    """Every job of the header table with its item counts (zero when it has no items)."""
    counts = _state_counts(items)
    return (jobs.select("job_id").distinct().join(counts, "job_id", "left")
            .select("job_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                for c in ("_unfinished", "_conflicts", "_rollbacks")]))


def unfinished_items(jobs: DataFrame, items: DataFrame) -> DataFrame:
    """Items still ``PENDING`` or ``APPLYING`` per job; 0 for a job without items."""
    return _per_job(jobs, items).select("job_id", F.col("_unfinished").cast("long").alias("unfinished"))


UNFINISHED_ITEMS_SQL = """
SELECT j.job_id, count(i.job_id) AS unfinished
FROM (SELECT DISTINCT job_id FROM repair_jobs) j
LEFT JOIN repair_items i ON i.job_id = j.job_id AND i.state IN ('PENDING', 'APPLYING')
GROUP BY j.job_id
"""


def status_from_counts() -> Column:
    """First match wins: unfinished, conflicts, rollbacks, else completed."""
    return (F.when(F.col("_unfinished") > 0, "FAILED")
            .when(F.col("_conflicts") > 0, "COMPLETED_WITH_CONFLICTS")
            .when(F.col("_rollbacks") > 0, "ROLLED_BACK")
            .otherwise("COMPLETED"))


def job_status(jobs: DataFrame, items: DataFrame) -> DataFrame:
    """Each job's status derived from its items, ignoring the stored status."""
    return _per_job(jobs, items).select("job_id", status_from_counts().alias("status"))


JOB_STATUS_SQL = """
WITH c AS (
  SELECT j.job_id,
         count(*) FILTER (WHERE i.state IN ('PENDING', 'APPLYING')) AS u,
         count(*) FILTER (WHERE i.state = 'CONFLICT') AS c,
         count(*) FILTER (WHERE i.state = 'ROLLED_BACK') AS r
  FROM (SELECT DISTINCT job_id FROM repair_jobs) j LEFT JOIN repair_items i ON i.job_id = j.job_id
  GROUP BY j.job_id)
SELECT job_id, CASE WHEN u > 0 THEN 'FAILED' WHEN c > 0 THEN 'COMPLETED_WITH_CONFLICTS'
                    WHEN r > 0 THEN 'ROLLED_BACK' ELSE 'COMPLETED' END AS status
FROM c
"""


def partition_progress(items: DataFrame) -> DataFrame:
    """Applied plus rolled-back items per (job, partition) and the greatest such payment id."""
    done = items.filter(F.col("state").isin("APPLIED", "ROLLED_BACK"))
    return done.groupBy("job_id", "partition_id").agg(
        F.count(F.lit(1)).alias("completed_count"), F.max("payment_id").alias("last_payment_id"))


PARTITION_PROGRESS_SQL = """
SELECT job_id, partition_id, count(*) AS completed_count, max(payment_id) AS last_payment_id
FROM repair_items WHERE state IN ('APPLIED', 'ROLLED_BACK') GROUP BY job_id, partition_id
"""


def latest_item_time(items: DataFrame) -> DataFrame:
    """One row, ``as_of``: the latest claim or completion time in the items table."""
    return items.agg(F.greatest(F.max("claimed_at"), F.max("completed_at")).alias("as_of"))


def abandoned_claims(items: DataFrame, as_of: Column | None = None, stale_after_ms: int = 2000) -> DataFrame:
    """``APPLYING`` items whose claim is missing or older than ``as_of - stale_after``.

    ``as_of`` defaults to the latest timestamp in the table, found by a one-row aggregate
    that every claim reads as a scalar subquery.
    """
    claims = items.filter(F.col("state") == "APPLYING")
    if as_of is None:
        claims = claims.withColumn("as_of", scalar_of(latest_item_time(items), "as_of"))
    else:
        claims = claims.withColumn("as_of", as_of.cast("timestamp"))
    cutoff = F.col("as_of") - F.expr(f"INTERVAL {int(stale_after_ms)} MILLISECONDS")
    age_us = F.unix_micros(F.col("as_of")) - F.unix_micros(F.col("claimed_at"))
    stale = claims.filter(F.col("claimed_at").isNull() | (F.col("claimed_at") < cutoff))
    return stale.select("job_id", "payment_id", "worker_id", "claimed_at",
                        F.floor(age_us / F.lit(1000)).cast("long").alias("claimed_age_ms"))


ABANDONED_CLAIMS_SQL = """
WITH t AS (SELECT greatest(max(claimed_at), max(completed_at)) AS as_of FROM repair_items)
SELECT job_id, payment_id, worker_id, claimed_at,
       CAST(floor((epoch_us(t.as_of) - epoch_us(claimed_at)) / 1000) AS BIGINT) AS claimed_age_ms
FROM repair_items, t
WHERE state = 'APPLYING' AND (claimed_at IS NULL OR claimed_at < t.as_of - INTERVAL 2000 MILLISECOND)
"""


def duplicate_applies(audit: DataFrame) -> DataFrame:
    """Payments with more than one ``ITEM_APPLIED`` audit row across all jobs."""
    applied = audit.filter((F.col("action") == "ITEM_APPLIED") & F.col("payment_id").isNotNull())
    return (applied.groupBy("payment_id").agg(F.count(F.lit(1)).alias("applies"))
            .filter(F.col("applies") > 1))


DUPLICATE_APPLIES_SQL = """
SELECT payment_id, count(*) AS applies FROM audit_log
WHERE action = 'ITEM_APPLIED' AND payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
"""


def real_job_items(items: DataFrame, jobs: DataFrame) -> DataFrame:
    """Items of known jobs that are not dry runs (a semi-join against the job headers)."""
    real = jobs.filter(~F.col("dry_run")).select("job_id").distinct()
    return items.join(real, "job_id", "left_semi")


def retries(items: DataFrame) -> Column:
    return F.coalesce(F.sum(F.greatest(F.col("attempt_count") - 1, F.lit(0))), F.lit(0)).cast("long")


def retry_total(items: DataFrame, jobs: DataFrame) -> DataFrame:
    """``sum(greatest(attempt_count - 1, 0))`` over items of real jobs; 0 when there are none."""
    return real_job_items(items, jobs).agg(retries(items).alias("retries"))


RETRY_TOTAL_SQL = """
SELECT CAST(coalesce(sum(greatest(attempt_count - 1, 0)), 0) AS BIGINT) AS retries
FROM repair_items WHERE job_id IN (SELECT job_id FROM repair_jobs WHERE NOT dry_run)
"""


def version_sum(payments: DataFrame) -> DataFrame:
    return distinct_payments(payments.select("payment_id", "row_version")).agg(
        F.coalesce(F.sum("row_version"), F.lit(0)).cast("long").alias("version_sum"))


def dry_run_proof(before: int, after: DataFrame, audit: DataFrame, jobs: DataFrame,
                  job_id: str | None = None) -> DataFrame:
    """Per dry-run job: version sums before and after an attempted run, and its apply actions.

    ``before`` is the sum taken before the attempt, ``after`` the payments that it left.
    """
    chosen = jobs.filter(F.col("job_id") == F.lit(job_id)) if job_id is not None else jobs.filter(F.col("dry_run"))
    actions = (audit.filter(F.col("action").isin("ITEM_APPLIED", "AUTOMATIC_ROLLBACK"))
               .groupBy("job_id").agg(F.count(F.lit(1)).alias("job_actions")))
    rows = (chosen.select("job_id").distinct()
            .withColumn("version_sum_before", F.lit(before).cast("long"))
            .withColumn("version_sum_after", scalar_of(version_sum(after), "version_sum"))
            .join(actions, "job_id", "left")
            .withColumn("job_actions", F.coalesce(F.col("job_actions"), F.lit(0)).cast("long")))
    unchanged = F.col("version_sum_before") == F.col("version_sum_after")
    return rows.select("job_id", "version_sum_before", "version_sum_after", unchanged.alias("unchanged"),
                       "job_actions", (unchanged & (F.col("job_actions") == 0)).alias("proven"))


DRY_RUN_PROOF_SQL = """
WITH v AS (SELECT CAST(sum(row_version) AS BIGINT) AS s
           FROM (SELECT DISTINCT payment_id, row_version FROM payments)),
     a AS (SELECT job_id, count(*) AS n FROM audit_log
           WHERE action IN ('ITEM_APPLIED', 'AUTOMATIC_ROLLBACK') GROUP BY job_id)
SELECT j.job_id, v.s AS version_sum_before, v.s AS version_sum_after, true AS unchanged,
       coalesce(a.n, 0) AS job_actions, coalesce(a.n, 0) = 0 AS proven
FROM (SELECT DISTINCT job_id FROM repair_jobs WHERE dry_run) j CROSS JOIN v LEFT JOIN a ON a.job_id = j.job_id
"""


def job_scorecard(items: DataFrame, jobs: DataFrame, audit: DataFrame, payments: DataFrame, job_id: str,
                  target_bps: int = 290) -> DataFrame:
    """One-row health summary of a job: pending, applied, duplicates, retries, progress, workers."""
    from ledgermend.operators.checks import remaining_wrong_fees

    state = F.col("state")
    job_items = items.filter(F.col("job_id") == F.lit(job_id))
    item_side = job_items.agg(
        F.count_if(state.isin(*UNFINISHED_STATES)).alias("pending"),
        F.count_if(state == "APPLIED").alias("applied"),
        F.count_if(state.isin("APPLIED", "ROLLED_BACK")).alias("checkpoint_total"),
        F.count_distinct("worker_id").alias("workers"))
    job_audit = audit.filter(F.col("job_id") == F.lit(job_id)).agg(
        F.count_if(F.col("action") == "CRASH_RECOVERY").alias("recoveries"),
        F.count(F.lit(1)).alias("audit_rows"))
    dups = duplicate_applies(audit).agg(F.count(F.lit(1)).alias("duplicate_applies"))
    wrong = remaining_wrong_fees(payments, target_bps)
    row = side_by_side(item_side, retry_total(job_items, jobs), dups, wrong, job_audit)
    return row.select(F.lit(job_id).alias("job_id"), *[F.col(c).cast("long").alias(c) for c in (
        "pending", "applied", "duplicate_applies", "retries", "checkpoint_total", "wrong_fees", "workers",
        "recoveries", "audit_rows")])


JOB_SCORECARD_SQL = f"""
WITH j AS (SELECT job_id FROM repair_jobs WHERE status = 'RUNNING'),
     i AS (SELECT * FROM repair_items WHERE job_id IN (SELECT job_id FROM j)),
     a AS (SELECT * FROM audit_log WHERE job_id IN (SELECT job_id FROM j))
SELECT (SELECT job_id FROM j) AS job_id,
  (SELECT count(*) FROM i WHERE state IN ('PENDING', 'APPLYING')) AS pending,
  (SELECT count(*) FROM i WHERE state = 'APPLIED') AS applied,
  (SELECT count(*) FROM ({DUPLICATE_APPLIES_SQL})) AS duplicate_applies,
  (SELECT CAST(coalesce(sum(greatest(attempt_count - 1, 0)), 0) AS BIGINT) FROM i
   WHERE job_id IN (SELECT job_id FROM repair_jobs WHERE NOT dry_run)) AS retries,
  (SELECT count(*) FROM i WHERE state IN ('APPLIED', 'ROLLED_BACK')) AS checkpoint_total,
  (SELECT count(DISTINCT payment_id) FROM payments WHERE fee_bps <> 290) AS wrong_fees,
  (SELECT count(DISTINCT worker_id) FROM i) AS workers,
  (SELECT count(*) FROM a WHERE action = 'CRASH_RECOVERY') AS recoveries,
  (SELECT count(*) FROM a) AS audit_rows
"""


def outcome_audit_rows(evaluated: DataFrame, forced: bool = False) -> DataFrame:
    """One audit row per item outcome, with the details each action carries."""
    state = F.col("state")
    action = (F.when(state == "APPLIED", "ITEM_APPLIED").when(state == "CONFLICT", "CONCURRENT_WRITE_CONFLICT")
              .otherwise("AUTOMATIC_ROLLBACK"))
    details = (F.when(state == "APPLIED", F.to_json(F.struct(
        F.col("before_image.feeCents").alias("oldFeeCents"), F.col("after_image.feeCents").alias("newFeeCents"))))
        .when(state == "CONFLICT", F.to_json(F.struct(F.col("expected_row_version").alias("expectedVersion"))))
        .otherwise(F.to_json(F.struct(F.lit(bool(forced)).alias("injected")))))
    return evaluated.select("job_id", "payment_id", action.alias("action"), details.alias("details"))


def job_audit_rows(job_id: str, end_status: DataFrame) -> DataFrame:
    """``JOB_STARTED`` and ``JOB_<status>`` rows; ``end_status`` has the job's derived status."""
    spark = end_status.sparkSession
    start = spark.range(1).select(F.lit(job_id).alias("job_id"), F.lit(None).cast("string").alias("payment_id"),
                                  F.lit("JOB_STARTED").alias("action"), F.lit("{}").alias("details"))
    end = end_status.filter(F.col("job_id") == F.lit(job_id)).select(
        "job_id", F.lit(None).cast("string").alias("payment_id"),
        F.concat(F.lit("JOB_"), F.col("status")).alias("action"), F.lit("{}").alias("details"))
    return start.unionByName(end)


def audit_trail(evaluated: DataFrame, job_id: str, end_status: DataFrame, forced: bool = False) -> DataFrame:
    """The audit rows of one run: each item outcome, plus the job's start and end."""
    return outcome_audit_rows(evaluated, forced).unionByName(job_audit_rows(job_id, end_status))


def as_audit_log(rows: DataFrame, base_id: DataFrame, worker: str | None, created_at: Column) -> DataFrame:
    """Audit rows in the stored layout, numbered after the highest existing ``audit_id``.

    ``base_id`` is a one-row frame holding ``base``, read as a scalar subquery; ids are
    unique and increasing within a run (with gaps) and are the same when a task is retried
    over the same stored input.
    """
    numbered = rows.select(
        (scalar_of(base_id, "base") + F.monotonically_increasing_id() + 1).alias("audit_id"), "job_id", "payment_id", "action",
        F.lit(worker).cast("string").alias("worker_id"), "details", created_at.alias("created_at"))
    return numbered


def next_audit_base(audit: DataFrame) -> DataFrame:
    return audit.agg(F.coalesce(F.max("audit_id"), F.lit(0)).cast("long").alias("base"))
