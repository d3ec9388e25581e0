"""Persisted plans and repair runs over a folder of stored tables.

Parquet has no multi-table transaction, so a run never edits what it read. Each run
attempt gets its own numbered folder; it first writes the item outcomes, then derives every
other output from that stored copy (the payment rows it wrote, the ledger legs, item
states, audit rows, per-partition progress) and writes the job status last. An attempt
counts only once its status folder is committed, so a run stopped half way is simply
ignored and the next attempt recomputes the same outcomes from the same snapshot.

The current state of every table is the stored base table plus what committed attempts
and plans add: ledger and audit rows are appended, and payments, item states and job
statuses are overlaid by the latest attempt that wrote them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermend.functions.scalars import scalar_of, side_by_side
from ledgermend.operators import jobs as job_ops
from ledgermend.operators import repair
from ledgermend.plans import planning
from ledgermend.schemas import ITEM_COLUMNS, JOBS, PAYMENT_COLUMNS, UNFINISHED_STATES
from ledgermend.session import fresh_dir
from ledgermend.sources.tables import (Tables, committed, committed_children, list_children, path_exists, read_many,
                                       table_path)

HEADER_COLUMNS = (*JOBS.fieldNames(), "plan_fingerprint")
UPDATE_COLUMNS = ("job_id", "payment_id", "state", "error", "attempt_count", "worker_id", "claimed_at",
                  "completed_at")
OUTCOME_COLUMNS = ("job_id", "payment_id", "state", "error", "fee_bps", "fee_cents", "merchant_net_cents",
                   "row_version")


def _ts(value: dt.datetime | None) -> dt.datetime:
    return value if value is not None else dt.datetime.now(dt.timezone.utc)


@dataclass
class RunResult:
    """What one attempt did: its folder, its stored outcomes and its counts."""
    job_id: str
    attempt_dir: str
    outcomes: DataFrame
    counts: dict
    claims_reset: int
    elapsed_ms: float


class RepairStore:
    """Stored base tables in ``data_dir`` plus the plans and runs kept under ``work_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str):
        self.spark = spark
        self.base = Tables(spark, data_dir)
        self.work = work_dir.rstrip("/")

    # Folders.

    def plan_dir(self, job_id: str) -> str:
        return f"{self.work}/plans/{job_id}"

    def attempt_dirs(self) -> list[str]:
        """Committed attempts in the order they were made."""
        return [d for d in list_children(self.spark, f"{self.work}/attempts") if committed(self.spark, f"{d}/status")]

    def new_attempt_dir(self) -> str:
        made = list_children(self.spark, f"{self.work}/attempts")
        return f"{self.work}/attempts/{len(made) + 1:06d}"

    def _parts(self, sub: str) -> list[str]:
        return [f"{d}/{sub}" for d in self.attempt_dirs()]

    def _plan_parts(self, sub: str) -> list[str]:
        plans = [p for p in list_children(self.spark, f"{self.work}/plans") if committed(self.spark, f"{p}/header")]
        return [f"{p}/{sub}" for p in plans]

    # Current tables.

    def payments(self) -> DataFrame:
        """Base payments with each run's written rows laid over them, the latest attempt winning.

        Runs store only the rows they wrote, so a run costs in proportion to its plan, not
        to the payments table. Copies of a payment stay in, for each reader to drop after its
        own filters.
        """
        deltas = self._parts("payments")
        if not deltas:
            return self.base.payments
        fields = [c for c in PAYMENT_COLUMNS if c != "payment_id"]
        latest = (self.spark.read.parquet(*deltas).groupBy("payment_id")
                  .agg(F.max_by(F.struct(*fields), F.col("attempt")).alias("p"))
                  .select("payment_id", *[F.col(f"p.{c}").alias(c) for c in fields]))
        kept = self.base.payments.join(latest.select("payment_id"), "payment_id", "left_anti")
        return kept.unionByName(latest)

    def ledger(self) -> DataFrame:
        parts = self._parts("ledger") + [p for added in ("rollback-legs", "missing-legs")
                                         for p in committed_children(self.spark, f"{self.work}/{added}")]
        return self.base.ledger_entries.unionByName(read_many(self.spark, parts, "ledger_entries"))

    def audit(self) -> DataFrame:
        added = read_many(self.spark, self._plan_parts("audit") + self._parts("audit"), "audit_log")
        return self.base.audit_log.unionByName(added)

    def headers(self) -> DataFrame:
        base = self.base.repair_jobs.withColumn("plan_fingerprint", F.lit(None).cast("string"))
        parts = self._plan_parts("header")
        if not parts:
            return base.select(*HEADER_COLUMNS)
        return base.select(*HEADER_COLUMNS).unionByName(self.spark.read.parquet(*parts).select(*HEADER_COLUMNS))

    def jobs(self) -> DataFrame:
        """Headers with the status and times of each job's latest committed attempt."""
        parts = self._parts("status")
        if not parts:
            return self.headers()
        latest = (self.spark.read.parquet(*parts).groupBy("job_id")
                  .agg(F.max_by(F.struct("status", "started_at", "completed_at"), F.col("attempt")).alias("s")))
        merged = self.headers().join(latest, "job_id", "left")
        return merged.select(*[
            F.coalesce(F.col(f"s.{c}"), F.col(c)).alias(c) if c in ("status", "started_at", "completed_at")
            else F.col(c) for c in HEADER_COLUMNS])

    def items(self) -> DataFrame:
        """Every plan item with the state the latest committed attempt left it in."""
        items = self.base.repair_items.select(*ITEM_COLUMNS)
        plans = self._plan_parts("items")
        if plans:
            items = items.unionByName(self.spark.read.parquet(*plans).select(*ITEM_COLUMNS))
        updates = self._parts("items")
        if not updates:
            return items
        latest = (self.spark.read.parquet(*updates).groupBy("job_id", "payment_id")
                  .agg(F.max_by(F.struct(*UPDATE_COLUMNS[2:]), F.col("attempt")).alias("u")))
        merged = items.join(latest, ["job_id", "payment_id"], "left")
        changed = F.col("u").isNotNull()
        return merged.select(*[F.when(changed, F.col(f"u.{c}")).otherwise(F.col(c)).alias(c)
                               if c in UPDATE_COLUMNS[2:] else F.col(c) for c in ITEM_COLUMNS])

    def outcomes(self, job_id: str) -> DataFrame:
        """What committed attempts did to the job's items, with the images they were planned from."""
        parts = [p for p in self._parts("outcomes") if committed(self.spark, p)]
        return self.spark.read.parquet(*parts).filter(F.col("job_id") == F.lit(job_id))

    def lineage(self, *sources: str) -> DataFrame:
        """Base lineage with what merges (``merged``) and the stream (``ingested``) added to it."""
        parts = [p for s in sources or ("merged", "ingested")
                 for p in committed_children(self.spark, f"{self.work}/lineage/{s}")]
        return self.base.record_lineage.unionByName(read_many(self.spark, parts, "record_lineage"))

    def event_dirs(self) -> list[str]:
        """Folders with events that jobs added to the outbox, each laid out like a folder of stored tables."""
        return [d for d in list_children(self.spark, f"{self.work}/events")
                if committed(self.spark, table_path(d, "outbox_events"))]

    def outbox(self) -> DataFrame:
        added = [table_path(d, "outbox_events") for d in self.event_dirs()]
        return self.base.outbox_events.unionByName(read_many(self.spark, added, "outbox_events"))

    def tables(self) -> Tables:
        """The current state as a :class:`Tables`, for the read-only operators."""
        return self.base.with_tables(payments=self.payments(), ledger_entries=self.ledger(),
                                     audit_log=self.audit(), repair_jobs=self.jobs().select(*JOBS.fieldNames()),
                                     repair_items=self.items(), record_lineage=self.lineage(),
                                     outbox_events=self.outbox())

    def write(self, frame: DataFrame, path: str) -> DataFrame:
        """Write a new dataset (never replacing one) and return it read back from storage."""
        frame.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def write_all(self, outputs: list[tuple[DataFrame, str]]) -> list[DataFrame]:
        """Write independent datasets as concurrent Spark jobs; all must finish, or it raises."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            futures = [pool.submit(self.write, frame, path) for frame, path in outputs]
            return [f.result() for f in futures]


# Planning.

def persist_plan(store: RepairStore, items: DataFrame, job_id: str, bad_config: str, target_bps: int,
                 dry_run: bool = False, created_at: dt.datetime | None = None) -> DataFrame:
    """Store a plan's items, then its audit row, then its header; refuses an existing plan.

    Returns the stored items. The header carries the item count and the fingerprint that a
    run checks before it changes anything. What a stopped attempt left without a header is no
    plan, and the next attempt writes beside it.
    """
    spark = store.spark
    if store.headers().filter(F.col("job_id") == F.lit(job_id)).limit(1).collect():
        raise repair.RepairRefused(f"a plan for job {job_id} exists already")
    folder = store.plan_dir(job_id)
    if path_exists(spark, folder):
        folder = fresh_dir(spark, job_id, f"{store.work}/plans")
    # The count and fingerprint are observed while the items are written.
    observed = Observation("plan")
    items.select(*ITEM_COLUMNS).observe(observed, *planning.plan_summary_metrics()) \
        .write.mode("errorifexists").parquet(f"{folder}/items")
    stored = spark.read.parquet(f"{folder}/items")
    summary = observed.get
    stamp = _ts(created_at)
    details = F.to_json(F.struct(F.lit(summary["fingerprint"]).alias("planHash"),
                                 F.lit(summary["items"]).cast("long").alias("affectedCount"),
                                 F.lit(bool(dry_run)).alias("dryRun")))
    base = job_ops.next_audit_base(store.audit())
    audit = job_ops.as_audit_log(
        spark.range(1).select(F.lit(job_id).alias("job_id"), F.lit(None).cast("string").alias("payment_id"),
                              F.lit("PLAN_CREATED").alias("action"), details.alias("details")),
        base, None, F.lit(stamp).cast("timestamp"))
    audit.write.mode("errorifexists").parquet(f"{folder}/audit")
    header = spark.createDataFrame(
        [(job_id, bad_config, int(target_bps), summary["fingerprint"], "PLANNED", bool(dry_run),
          int(summary["items"]), stamp, None, None, summary["fingerprint"])],
        T.StructType(JOBS.fields + [T.StructField("plan_fingerprint", T.StringType())]))
    header.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/header")
    return stored


def create_plan(store: RepairStore, job_id: str, bad_config: str, target_bps: int, partitions: int = 32,
                dry_run: bool = False, payments: DataFrame | None = None) -> DataFrame:
    """Plan from the store's current payments and lineage and persist it; returns the stored items."""
    current = payments if payments is not None else store.payments()
    items = planning.plan_items(current, store.lineage(), bad_config, target_bps, partitions, job_id)
    return persist_plan(store, items, job_id, bad_config, target_bps, dry_run)


# Running.

def _header(store: RepairStore, job_id: str, job_items: DataFrame | None = None, **counted: DataFrame):
    """The job's header row; with ``job_items`` it also carries their fingerprint now, and each
    frame in ``counted`` adds its row count under its name, all read in the same Spark action.
    Raises for an unknown or dry-run job."""
    header = store.jobs().filter(F.col("job_id") == F.lit(job_id)).limit(1)
    if job_items is not None:
        header = header.withColumn("_fingerprint_now",
                                   scalar_of(planning.fingerprint_of(job_items, by=()), "fingerprint"))
    for name, frame in counted.items():
        header = header.withColumn(name, scalar_of(frame.agg(F.count(F.lit(1)).alias("n")), "n"))
    rows = header.collect()
    if not rows:
        raise repair.RepairRefused(f"unknown repair job {job_id}")
    refuse_dry_run(rows[0])
    return rows[0]


def refuse_dry_run(header) -> None:
    if header["dry_run"]:
        raise repair.RepairRefused(f"repair job {header['job_id']} is a dry run and may not change data")


def verify_fingerprint(header, job_items: DataFrame | None = None) -> str:
    """The plan's fingerprint now; raises when the header recorded a different one.

    Uses the fingerprint already read with the header when there is one, else computes it
    from ``job_items``.
    """
    fields = header.asDict() if hasattr(header, "asDict") else dict(header)
    if "_fingerprint_now" in fields:
        now = fields["_fingerprint_now"]
    else:
        now = planning.fingerprint_of(job_items, by=()).collect()[0]["fingerprint"]
    recorded = header["plan_fingerprint"]
    if recorded is not None and recorded != now:
        raise repair.RepairRefused(f"plan of job {header['job_id']} changed since it was persisted")
    return now


def run_job(store: RepairStore, job_id: str, worker: str = "spark", as_of: dt.datetime | None = None,
            resume: bool = False, stale_after_ms: int = 2000, written_fee: Column | None = None,
            header=None) -> RunResult:
    """Take every runnable item of ``job_id`` to one outcome and write all that follows from it.

    With ``resume`` stale ``APPLYING`` claims are released first and processed like pending
    items, and a ``CRASH_RECOVERY`` audit row records how many. ``written_fee`` replaces the
    fee actually written (a test hook that forces postcondition failures). With a ``header`` read
    before, a dry run is refused without reading anything.
    """
    import time

    if header is not None:
        refuse_dry_run(header)

    spark = store.spark
    started = time.monotonic()
    stamp = _ts(as_of)
    as_of_col = F.lit(stamp).cast("timestamp")
    all_items = store.items()
    job_items = all_items.filter(F.col("job_id") == F.lit(job_id))
    pending = job_items.filter(F.col("state") == "PENDING")
    released = None
    if resume:
        stale = job_ops.abandoned_claims(job_items, as_of_col, stale_after_ms).select("job_id", "payment_id")
        released = job_items.join(stale, ["job_id", "payment_id"], "left_semi")
        pending = pending.unionByName(released)
    # One action reads the header, the plan's fingerprint now and how many claims are released.
    header = _header(store, job_id, job_items, **({"_released": released} if resume else {}))
    verify_fingerprint(header)
    claims_reset = int(header["_released"]) if resume else 0

    evaluated = repair.evaluate_items(pending, store.payments(), store.ledger(), job_id, written_fee)
    attempt_dir = store.new_attempt_dir()
    attempt_no = int(attempt_dir.rsplit("/", 1)[1])
    outcomes = store.write(evaluated.select(
        "job_id", "payment_id", "partition_id", "expected_row_version", "before_image", "after_image",
        "attempt_count", "conflict", "delta", "new_fee_leg", "new_merchant_leg",
        "new_fee_undo", "new_merchant_undo", "ledger_sum", "valid", "state",
        "error", "fee_bps", "fee_cents", "merchant_net_cents", "row_version"), f"{attempt_dir}/outcomes")

    # One small aggregate gives this attempt's counts and the job's state counts after it;
    # everything else derives from the stored outcomes.
    after = repair.items_after(job_items, outcomes, job_id)
    state = F.col("state")
    tally = side_by_side(after.agg(
        F.count_if(state.isin(*UNFINISHED_STATES)).alias("_unfinished"),
        F.count_if(state == "CONFLICT").alias("_conflicts"), F.count_if(state == "ROLLED_BACK").alias("_rollbacks"),
    ), outcomes.agg(*[F.count_if(state == s).alias(s) for s in ("APPLIED", "CONFLICT", "ROLLED_BACK")])
    ).collect()[0]
    status = ("FAILED" if tally["_unfinished"] else "COMPLETED_WITH_CONFLICTS" if tally["_conflicts"]
              else "ROLLED_BACK" if tally["_rollbacks"] else "COMPLETED")
    counts = {s: int(tally[s]) for s in ("APPLIED", "CONFLICT", "ROLLED_BACK")}

    def job_row(action: str, details: Column) -> DataFrame:
        return spark.range(1).select(F.lit(job_id).alias("job_id"), F.lit(None).cast("string").alias("payment_id"),
                                     F.lit(action).alias("action"), details.alias("details"))

    audit_rows = job_row("JOB_STARTED", F.lit("{}"))
    if claims_reset:
        audit_rows = audit_rows.unionByName(job_row("CRASH_RECOVERY", F.to_json(F.struct(
            F.lit(claims_reset).cast("long").alias("claimsReset"),
            F.lit(int(stale_after_ms)).cast("long").alias("olderThanMs")))))
    audit_rows = (audit_rows.unionByName(job_ops.outcome_audit_rows(outcomes, written_fee is not None))
                  .unionByName(job_row(f"JOB_{status}", F.lit("{}"))))

    # The outputs are independent of each other, so concurrent Spark jobs write them; they
    # share the executors.
    legs = repair.repair_postings(outcomes).unionByName(repair.rollback_postings(outcomes))
    store.write_all([
        (repair.written_payments(store.payments(), outcomes, as_of_col, honour_postcondition=True,
                                 only_changed=True).withColumn("attempt", F.lit(attempt_no)),
         f"{attempt_dir}/payments"),
        (repair.as_ledger_rows(legs, as_of_col), f"{attempt_dir}/ledger"),
        (outcomes.select("job_id", "payment_id", "state", "error",
                         (F.col("attempt_count") + 1).cast("int").alias("attempt_count"),
                         F.lit(worker).alias("worker_id"), as_of_col.alias("claimed_at"),
                         as_of_col.alias("completed_at"), F.lit(attempt_no).alias("attempt")),
         f"{attempt_dir}/items"),
        (job_ops.as_audit_log(audit_rows, job_ops.next_audit_base(store.audit()), worker, as_of_col),
         f"{attempt_dir}/audit"),
        (job_ops.partition_progress(after), f"{attempt_dir}/progress"),
    ])
    spark.createDataFrame([(job_id, status, stamp, stamp, attempt_no)],
                          "job_id string, status string, started_at timestamp, completed_at timestamp, attempt int") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{attempt_dir}/status")
    return RunResult(job_id, attempt_dir, outcomes.select(*OUTCOME_COLUMNS), counts, claims_reset,
                     (time.monotonic() - started) * 1000.0)


def unfinished_count(store: RepairStore, job_id: str) -> int:
    return store.items().filter((F.col("job_id") == F.lit(job_id))
                                & F.col("state").isin(*UNFINISHED_STATES)).count()


# A follow-up plan in SQL: the running job's resume outcomes laid over the payments, then the
# plan rules over the result, under the job id derived from the run's job id (the MD5 of
# 'followup:' and that id, laid out as a UUID) with the run's bad configuration and target.
FOLLOWUP_PLAN_SQL = repair.EVALUATION_TEMPLATE.format(states="'PENDING', 'APPLYING'") + f""",
o AS ({repair.RUN_OUTCOMES_SELECT}),
t AS (SELECT job_id AS run_job, bad_config_version AS bad, target_fee_bps AS target,
             md5('followup:' || job_id) AS h FROM repair_jobs WHERE status = 'RUNNING'),
cur AS (
  SELECT p.payment_id, p.amount_cents, p.status, p.captured_cents, p.refunded_cents, p.code_version,
         p.config_version,
         CASE WHEN o.state IN ('APPLIED', 'ROLLED_BACK') THEN o.fee_bps ELSE p.fee_bps END AS fee_bps,
         CASE WHEN o.state IN ('APPLIED', 'ROLLED_BACK') THEN o.fee_cents ELSE p.fee_cents END AS fee_cents,
         CASE WHEN o.state IN ('APPLIED', 'ROLLED_BACK') THEN o.merchant_net_cents ELSE p.merchant_net_cents END
           AS merchant_net_cents,
         CASE WHEN o.state IN ('APPLIED', 'ROLLED_BACK') THEN o.row_version ELSE p.row_version END AS row_version
  FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN o ON o.payment_id = p.payment_id),
f AS (
  SELECT cur.*, ((captured_cents - refunded_cents) * (SELECT target FROM t) + 5000) // 10000 AS after_fee,
         {planning.WORDS_SQL} AS u
  FROM cur
  WHERE fee_bps <> (SELECT target FROM t)
    AND payment_id IN (SELECT record_id FROM record_lineage WHERE config_version = (SELECT bad FROM t))),
n AS (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
             || '-' || substr(h, 21, 12) AS job_id FROM t)
SELECT (SELECT job_id FROM n) AS job_id, payment_id,
       sha256(lower((SELECT job_id FROM n)) || ':' || lower(payment_id)) AS repair_key,
       {planning.PARTITION_SQL} AS partition_id, row_version AS expected_row_version,
       amount_cents AS before_amount_cents, fee_bps AS before_fee_bps, fee_cents AS before_fee_cents,
       captured_cents AS before_captured_cents, refunded_cents AS before_refunded_cents,
       merchant_net_cents AS before_merchant_net_cents, status AS before_status,
       code_version AS before_code_version, config_version AS before_config_version,
       row_version AS before_row_version,
       amount_cents AS after_amount_cents, CAST((SELECT target FROM t) AS INTEGER) AS after_fee_bps,
       CAST(after_fee AS BIGINT) AS after_fee_cents, captured_cents AS after_captured_cents,
       refunded_cents AS after_refunded_cents, CAST(captured_cents - refunded_cents - after_fee AS BIGINT)
         AS after_merchant_net_cents, status AS after_status, code_version AS after_code_version,
       config_version AS after_config_version, row_version AS after_row_version,
       'PENDING' AS state, CAST(0 AS INTEGER) AS attempt_count
FROM f
"""
