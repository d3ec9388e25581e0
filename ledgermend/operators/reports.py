"""Reports for operators and customers: fee checks, refunds due, latency impact and run summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.functions.pricing import checked_fee_due, fee_due, fee_inputs_invalid
from ledgermend.functions.scalars import side_by_side
from ledgermend.operators.checks import distinct_payments


def fee_assess(payments: DataFrame, bps: int | None = None) -> DataFrame:
    """The fee each payment should carry at ``bps`` (default its own rate) and whether it does.

    A row that cannot be priced (negative amount, refund above capture, rate outside
    0..10000) fails the query instead of producing a value.
    """
    rate = F.col("fee_bps") if bps is None else F.lit(int(bps))
    rows = distinct_payments(payments.select("payment_id", "captured_cents", "refunded_cents", "fee_bps",
                                             "fee_cents"))
    due = checked_fee_due(F.col("captured_cents"), F.col("refunded_cents"), rate, F.col("payment_id"))
    return rows.select("payment_id", "fee_cents", due.alias("fee_due_cents")).select(
        "payment_id", "fee_due_cents", (F.col("fee_cents") == F.col("fee_due_cents")).alias("fee_matches"))


FEE_ASSESS_SQL = """
SELECT payment_id, CAST(((captured_cents - refunded_cents) * CAST(fee_bps AS HUGEINT) + 5000) // 10000 AS BIGINT)
         AS fee_due_cents,
       fee_cents = ((captured_cents - refunded_cents) * CAST(fee_bps AS HUGEINT) + 5000) // 10000 AS fee_matches
FROM (SELECT DISTINCT * FROM payments)
"""


def fee_formula_drift(payments: DataFrame) -> DataFrame:
    """Per configuration version: payments whose stored fee is not the fee due at their own rate.

    Planning selects on the rate alone, so a wrong fee written at the right rate is never
    planned, and the invariant checks do not test the fee formula either. This report
    closes that gap. The version is the payment's own ``config_version``, the configuration
    of the last business write, which is also the one that priced the stored fee (a refund
    reprices and restamps; a repair changes the fee but keeps the version). Rows that cannot
    be priced (negative amounts, refund above capture, rate outside 0..10000) are counted
    as ``unpriceable`` rather than failing the report. ``fee_gap_cents`` sums stored minus
    due fees. Each task aggregates its own rows before the shuffle, so a version holding
    most payments is no hot spot.
    """
    # Copies share every column, so the projection is de-duplicated whole: a hash aggregate,
    # partial on every task, with no sort.
    rows = payments.select("payment_id", "config_version", "captured_cents", "refunded_cents", "fee_bps",
                           "fee_cents").dropDuplicates()
    captured, refunded, bps = F.col("captured_cents"), F.col("refunded_cents"), F.col("fee_bps")
    unpriceable = fee_inputs_invalid(captured, refunded, bps)
    gap = F.when(~unpriceable, F.col("fee_cents") - fee_due(captured, refunded, bps))
    return rows.groupBy("config_version").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(unpriceable).alias("unpriceable"),
        F.count_if(gap != 0).alias("fee_mismatches"),
        F.coalesce(F.sum(gap), F.lit(0)).cast("long").alias("fee_gap_cents"))


FEE_FORMULA_DRIFT_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, config_version, captured_cents, refunded_cents, fee_bps, fee_cents FROM payments),
d AS (
  SELECT config_version,
         captured_cents < 0 OR refunded_cents < 0 OR refunded_cents > captured_cents
           OR fee_bps < 0 OR fee_bps > 10000 AS unpriceable,
         fee_cents - CAST(((captured_cents - refunded_cents) * CAST(fee_bps AS HUGEINT) + 5000) // 10000 AS BIGINT)
           AS gap
  FROM p)
SELECT config_version, count(*) AS payments, count_if(unpriceable) AS unpriceable,
       count_if(NOT unpriceable AND gap <> 0) AS fee_mismatches,
       CAST(coalesce(sum(CASE WHEN NOT unpriceable THEN gap END), 0) AS BIGINT) AS fee_gap_cents
FROM d GROUP BY config_version
"""


def ledger_account_totals(ledger: DataFrame) -> DataFrame:
    """Per account, entry kind and repair job: the number of legs and their total.

    Business legs carry no repair job, so they form one row per account and kind; repair
    and rollback legs form one row per job. After a repair, the ``PLATFORM_FEE`` total of a
    job's ``REPAIR`` legs is the fee the job moved, to be reconciled against the planned
    refunds, and the ``MERCHANT`` row of the same job must be its negative. Each leg counts
    once per entry id (copies share every column, so the projection is de-duplicated whole,
    by hashing); the groups are few, so every task combines its rows before the shuffle.
    """
    legs = ledger.select("entry_id", "account", "entry_kind", "repair_job_id", "amount_cents").dropDuplicates()
    return legs.groupBy("account", "entry_kind", "repair_job_id").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount_cents").cast("long").alias("total_cents"))


LEDGER_ACCOUNT_TOTALS_SQL = """
SELECT account, entry_kind, repair_job_id, count(*) AS legs, CAST(sum(amount_cents) AS BIGINT) AS total_cents
FROM (SELECT DISTINCT entry_id, account, entry_kind, repair_job_id, amount_cents FROM ledger_entries)
GROUP BY account, entry_kind, repair_job_id
"""


def merchant_refund_due(drift: DataFrame) -> DataFrame:
    """Per merchant: planned payments and the total fee change (negative when fees come back).

    ``drift`` holds the implicated payments with their ``_after_fee``. The aggregate is
    computed partially on every task, so a merchant holding a large share is no hot spot.
    """
    delta = F.col("_after_fee") - F.col("fee_cents")
    per_merchant = drift.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(delta).cast("long").alias("fee_delta_cents"))
    return per_merchant.withColumn("net_delta_cents", -F.col("fee_delta_cents"))


MERCHANT_REFUND_DUE_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM payments
  WHERE fee_bps <> 290
    AND payment_id IN (SELECT record_id FROM record_lineage WHERE config_version = 'bad-fees-v2'))
SELECT merchant_id, count(*) AS payments,
       CAST(sum(((captured_cents - refunded_cents) * 290 + 5000) // 10000 - fee_cents) AS BIGINT) AS fee_delta_cents,
       CAST(-sum(((captured_cents - refunded_cents) * 290 + 5000) // 10000 - fee_cents) AS BIGINT) AS net_delta_cents
FROM p GROUP BY merchant_id
"""

QUANTILES = (0.5, 0.95)


def nearest_rank(values: DataFrame, group: str, value: str, quantiles: tuple[float, ...]) -> DataFrame:
    """Exact nearest-rank quantiles: per group and ``p``, the value at rank ``ceil(p * n)``.

    Nothing is gathered into one task. Equal values first collapse to (value, count) rows,
    so a value repeated a billion times is one row. Each value falls into a bucket computed
    from the value alone, growing with its square root. Running counts over the buckets tell
    which one holds a wanted rank, and only that bucket is looked through.
    """
    bucket = F.floor(F.signum(value) * F.sqrt(F.abs(F.col(value)))).alias("_bucket")
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).select(group, value, "_n", bucket)
    by_bucket = Window.partitionBy(group).orderBy("_bucket")
    running = by_bucket.rowsBetween(Window.unboundedPreceding, 0)
    whole = by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = hist.groupBy(group, "_bucket").agg(F.sum("_n").alias("_span")).select(
        group, "_bucket", (F.sum("_span").over(running) - F.col("_span")).alias("_start"), "_span",
        F.sum("_span").over(whole).alias("_total"))
    located = spans.withColumn("quantile", F.explode(F.array(*[F.lit(float(q)) for q in quantiles]))).withColumn(
        "_rank", F.ceil(F.col("quantile") * F.col("_total")).cast("long")).filter(
        (F.col("_rank") > F.col("_start")) & (F.col("_rank") <= F.col("_start") + F.col("_span")))
    within = Window.partitionBy(group, "quantile").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = hist.join(located, [group, "_bucket"]).withColumn(
        "_upto", F.col("_start") + F.sum("_n").over(within)).filter(F.col("_upto") >= F.col("_rank"))
    return picked.groupBy(group, "quantile").agg(F.min(value).alias(value))


def latency_impact(samples: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Nearest-rank p50 and p95 latency in ms per phase, and the change against the baseline.

    A phase without samples gives 0; a zero baseline gives a change of 0.
    """
    spark = samples.sparkSession
    timed = samples.filter(F.col("nanos").isNotNull()).select("phase", "nanos")
    found = nearest_rank(timed, "phase", "nanos", quantiles)
    grid = spark.createDataFrame([(float(q),) for q in quantiles], "quantile double")

    def phase_ms(name: str) -> DataFrame:
        part = found.filter(F.col("phase") == name).select(
            "quantile", (F.col("nanos") / F.lit(1e6)).alias(f"{name}_ms"))
        return part

    rows = (grid.join(phase_ms("baseline"), "quantile", "left").join(phase_ms("concurrent"), "quantile", "left")
            .select("quantile", F.coalesce("baseline_ms", F.lit(0.0)).alias("baseline_ms"),
                    F.coalesce("concurrent_ms", F.lit(0.0)).alias("concurrent_ms")))
    change = F.when(F.col("baseline_ms") == 0, F.lit(0.0)).otherwise(
        (F.col("concurrent_ms") - F.col("baseline_ms")) / F.col("baseline_ms") * 100.0)
    return rows.select("quantile", "baseline_ms", "concurrent_ms", change.alias("change_pct"))


LATENCY_IMPACT_SQL = """
WITH s AS (SELECT phase, nanos, row_number() OVER (PARTITION BY phase ORDER BY nanos) AS rn,
                  count(*) OVER (PARTITION BY phase) AS n
           FROM latency_samples WHERE nanos IS NOT NULL),
q AS (SELECT * FROM (VALUES (0.5::DOUBLE), (0.95::DOUBLE)) t(quantile)),
v AS (SELECT q.quantile, s.phase, s.nanos / 1e6 AS ms FROM q JOIN s ON s.rn = CAST(ceil(q.quantile * s.n) AS BIGINT)),
r AS (SELECT q.quantile,
             coalesce((SELECT ms FROM v WHERE v.quantile = q.quantile AND phase = 'baseline'), 0) AS baseline_ms,
             coalesce((SELECT ms FROM v WHERE v.quantile = q.quantile AND phase = 'concurrent'), 0) AS concurrent_ms
      FROM q)
SELECT quantile, baseline_ms, concurrent_ms,
       CASE WHEN baseline_ms = 0 THEN 0.0 ELSE (concurrent_ms - baseline_ms) / baseline_ms * 100 END AS change_pct
FROM r
"""


def run_summary(label: str, outcomes: DataFrame, elapsed_ms: Column | float) -> DataFrame:
    """One row per run: applies, conflicts and rollbacks of its outcomes and its elapsed time."""
    state = F.col("state")
    elapsed = elapsed_ms if isinstance(elapsed_ms, Column) else F.lit(float(elapsed_ms))
    return outcomes.agg(
        F.count_if(state == "APPLIED").alias("applied"), F.count_if(state == "CONFLICT").alias("conflicts"),
        F.count_if(state == "ROLLED_BACK").alias("rollbacks"), F.count(F.lit(1)).alias("items"),
    ).select(F.lit(label).alias("run"), "*", elapsed.cast("double").alias("elapsed_ms"))


def run_report(summaries: DataFrame, invariants: DataFrame, wrong_fees: DataFrame, duplicate_applies: DataFrame,
               followup_items: DataFrame, account_mismatches: DataFrame | None = None) -> DataFrame:
    """Totals over the runs, throughput, invariant results and a verdict, in one row.

    ``passed`` needs the invariants to hold and no payment to have been repaired twice;
    ``wrong_fees``, the follow-up size and, when given, the number of payment accounts whose
    ledger disagrees with the payment are reported beside it.
    """
    totals = summaries.agg(
        F.sum("applied").cast("long").alias("applied"), F.sum("conflicts").cast("long").alias("conflicts"),
        F.sum("rollbacks").cast("long").alias("rollbacks"), F.sum("elapsed_ms").alias("elapsed_ms"),
        F.to_json(F.collect_list(F.struct(*summaries.columns))).alias("runs"))
    followups = followup_items.agg(F.count(F.lit(1)).alias("followup_items"))
    dups = duplicate_applies.agg(F.count(F.lit(1)).alias("duplicate_applies"))
    mismatches = (account_mismatches if account_mismatches is not None
                  else summaries.sparkSession.createDataFrame([], "payment_id string"))
    accounts = mismatches.agg(F.count(F.lit(1)).alias("account_mismatches"))
    report = side_by_side(totals, invariants, wrong_fees, dups, followups, accounts)
    rate = F.try_divide(F.col("applied").cast("double"), F.col("elapsed_ms") / F.lit(1000.0))
    return report.select(
        "runs", "applied", "conflicts", "rollbacks", "elapsed_ms",
        F.coalesce(rate, F.lit(0.0)).alias("records_per_second"), "followup_items",
        "invalid_payments", "unbalanced_ledgers", "duplicate_lineage", "duplicate_applies",
        F.col("valid").alias("invariants_valid"), "wrong_fees", "account_mismatches",
        (F.col("valid") & (F.col("duplicate_applies") == 0)).alias("passed"))
