"""Applying a plan: version checks, fee writes, balancing legs, postconditions and rollback.

:func:`evaluate_items` decides every runnable item's outcome in one pass: a join of the
items with current payments and with the ledger sums of only the implicated payments. Each
repair view (conflicts, corrected payments, postings, postcondition, rollback, outcomes) is
a projection of that evaluation, so they always agree with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.functions.images import flatten_image
from ledgermend.functions.keys import natural_uuid
from ledgermend.operators.checks import distinct_payments
from ledgermend.schemas import CONFLICT_ERROR, PAYMENT_COLUMNS, ROLLBACK_ERROR

OUTCOME_COLUMNS = ("job_id", "payment_id", "state", "error", "fee_bps", "fee_cents", "merchant_net_cents",
                   "row_version")


class RepairRefused(RuntimeError):
    """The job is unknown, a dry run, or its plan no longer matches its fingerprint."""


def job_header(jobs: DataFrame, job_id: str):
    rows = jobs.filter(F.col("job_id") == F.lit(job_id)).limit(2).collect()
    return rows[0] if rows else None


def ensure_runnable(jobs: DataFrame, job_id: str):
    """The job's header row; raises for an unknown or dry-run job."""
    header = job_header(jobs, job_id)
    if header is None:
        raise RepairRefused(f"unknown repair job {job_id}")
    if header["dry_run"]:
        raise RepairRefused(f"repair job {job_id} is a dry run and may not change data")
    return header


def only_job_id(jobs: DataFrame, status: str) -> str:
    """The id of the one job with this stored status."""
    rows = jobs.filter(F.col("status") == status).select("job_id").distinct().limit(2).collect()
    if len(rows) != 1:
        raise RepairRefused(f"expected exactly one {status} job, found {len(rows)}")
    return rows[0]["job_id"]


def running_job_id(jobs: DataFrame) -> str:
    """The id of the one job whose stored status is ``RUNNING``."""
    return only_job_id(jobs, "RUNNING")


def runnable_items(jobs: DataFrame, items: DataFrame, job_id: str) -> DataFrame:
    """The job's ``PENDING`` items with flattened images; unknown and dry-run jobs raise."""
    ensure_runnable(jobs, job_id)
    pending = items.filter((F.col("job_id") == F.lit(job_id)) & (F.col("state") == "PENDING"))
    return pending.select("job_id", "payment_id", "repair_key", "partition_id", "expected_row_version",
                          *flatten_image("before_image", "before"), *flatten_image("after_image", "after"),
                          "state", "attempt_count")


#: Legs that a job posts for an item, each with its own bit.
JOB_LEGS = {("REPAIR", "PLATFORM_FEE"): 1, ("REPAIR", "MERCHANT"): 2, ("ROLLBACK", "PLATFORM_FEE"): 4,
            ("ROLLBACK", "MERCHANT"): 8}


def posted_legs(ledger: DataFrame, ids: DataFrame, job_id: str) -> DataFrame:
    """Per payment in ``ids`` the ledger's total and which of the job's own legs it holds already.

    Copies of a leg are dropped after a shuffle on the entry id, so a payment with a large share
    of all legs is spread over many tasks and sends one partial total from each.
    """
    leg = F.lit(0)
    for (kind, account), bit in JOB_LEGS.items():
        leg = F.when((F.col("repair_job_id") == F.lit(job_id)) & (F.col("entry_kind") == kind)
                     & (F.col("account") == account), F.lit(bit)).otherwise(leg)
    legs = ledger.join(ids, "payment_id", "left_semi").select("payment_id", "entry_id", "amount_cents", leg.alias("leg"))
    return (legs.repartition("entry_id").dropDuplicates(["entry_id", "payment_id"]).groupBy("payment_id")
            .agg(F.sum("amount_cents").alias("_prior_sum"), F.bit_or("leg").alias("_legs")))


def evaluate_items(items: DataFrame, payments: DataFrame, ledger: DataFrame, job_id: str,
                   written_fee: Column | None = None) -> DataFrame:
    """The outcome of every given item of ``job_id`` (callers pass the items to process).

    ``written_fee`` is the fee actually written, as an expression over the item's columns;
    it defaults to the planned fee and lets a test force a bad write. Columns: the item's
    keys and images, the current payment, ``conflict``, the written money fields, ``delta``,
    which ``REPAIR`` and ``ROLLBACK`` legs are new, ``ledger_sum``, ``valid``, ``state``, ``error`` and the
    payment's values after the item.
    """
    todo = items.filter(F.col("job_id") == F.lit(job_id)).select(
        "job_id", "payment_id", "repair_key", "partition_id", "expected_row_version", "before_image",
        "after_image", "attempt_count")
    ids = todo.select("payment_id")
    # Only the planned payments are looked up: the semi-join runs before the de-duplication,
    # so the payments table is never de-duplicated as a whole.
    current = distinct_payments(payments.join(ids, "payment_id", "left_semi")).select(
        "payment_id", F.lit(True).alias("_exists"), F.col("fee_bps").alias("cur_fee_bps"),
        F.col("fee_cents").alias("cur_fee_cents"), F.col("merchant_net_cents").alias("cur_net_cents"),
        F.col("captured_cents").alias("cur_captured_cents"), F.col("refunded_cents").alias("cur_refunded_cents"),
        F.col("row_version").alias("cur_row_version"))
    fee = written_fee if written_fee is not None else F.col("after_image.feeCents")
    joined = todo.join(current, "payment_id", "left").join(
        posted_legs(ledger, ids, job_id), "payment_id", "left")

    conflict = F.col("_exists").isNull() | (F.col("cur_row_version") != F.col("expected_row_version"))
    # The planned amount is written as it is; the check below finds one that does not add up.
    written_net = F.col("after_image.merchantNetCents") if written_fee is None else (
        F.col("after_image.capturedCents") - F.col("after_image.refundedCents") - F.col("w_fee_cents"))
    delta = F.col("w_fee_cents") - F.col("cur_fee_cents")
    staged = joined.select(
        "*", conflict.alias("conflict"), fee.cast("long").alias("w_fee_cents"),
        F.col("after_image.feeBps").alias("w_fee_bps"),
    ).withColumn("w_net_cents", written_net).withColumn("delta", F.when(~F.col("conflict"), delta))

    def new(kind: str, account: str) -> Column:
        posted = F.coalesce(F.col("_legs"), F.lit(0)).bitwiseAND(F.lit(JOB_LEGS[kind, account]))
        return ~F.col("conflict") & (posted == 0)

    new_fee_leg, new_merchant_leg = new("REPAIR", "PLATFORM_FEE"), new("REPAIR", "MERCHANT")
    added = (F.when(new_fee_leg, F.col("delta")).otherwise(F.lit(0))
             + F.when(new_merchant_leg, -F.col("delta")).otherwise(F.lit(0)))
    ledger_sum = F.coalesce(F.col("_prior_sum"), F.lit(0)) + added
    valid = ((F.col("w_fee_bps") == F.col("after_image.feeBps"))
             & (F.col("w_fee_cents") == F.col("after_image.feeCents"))
             & (F.col("w_net_cents") == F.col("cur_captured_cents") - F.col("cur_refunded_cents") - F.col("w_fee_cents"))
             & (F.col("ledger_sum") == 0))
    evaluated = staged.select(
        "*", new_fee_leg.alias("new_fee_leg"), new_merchant_leg.alias("new_merchant_leg"),
        new("ROLLBACK", "PLATFORM_FEE").alias("new_fee_undo"), new("ROLLBACK", "MERCHANT").alias("new_merchant_undo"),
    ).withColumn("ledger_sum", F.when(~F.col("conflict"), ledger_sum.cast("long"))) \
        .withColumn("valid", F.when(~F.col("conflict"), F.coalesce(valid, F.lit(False))))
    state = F.when(F.col("conflict"), "CONFLICT").when(F.col("valid"), "APPLIED").otherwise("ROLLED_BACK")
    rolled = F.col("state") == "ROLLED_BACK"
    applied = F.col("state") == "APPLIED"
    return evaluated.withColumn("state", state).select(
        "*",
        F.when(F.col("conflict"), CONFLICT_ERROR).when(rolled, ROLLBACK_ERROR).alias("error"),
        F.when(applied, F.col("w_fee_bps")).when(rolled, F.col("before_image.feeBps"))
        .otherwise(F.col("cur_fee_bps")).alias("fee_bps"),
        F.when(applied, F.col("w_fee_cents")).when(rolled, F.col("before_image.feeCents"))
        .otherwise(F.col("cur_fee_cents")).alias("fee_cents"),
        F.when(applied, F.col("w_net_cents")).when(rolled, F.col("before_image.merchantNetCents"))
        .otherwise(F.col("cur_net_cents")).alias("merchant_net_cents"),
        F.when(applied, F.col("expected_row_version") + 1).when(rolled, F.col("expected_row_version") + 2)
        .otherwise(F.col("cur_row_version")).alias("row_version"),
    )


def pending_of(items: DataFrame, job_id: str) -> DataFrame:
    return items.filter((F.col("job_id") == F.lit(job_id)) & (F.col("state") == "PENDING"))


def detect_conflicts(evaluated: DataFrame) -> DataFrame:
    """Items whose payment is missing or has moved past the planned version."""
    return evaluated.filter(F.col("conflict")).select(
        "job_id", "payment_id", "expected_row_version", F.col("cur_row_version").alias("current_row_version"),
        F.lit("CONFLICT").alias("state"), F.lit(CONFLICT_ERROR).alias("error"))


def written_payments(payments: DataFrame, evaluated: DataFrame, as_of: Column,
                     honour_postcondition: bool, only_changed: bool = False) -> DataFrame:
    """The whole payments table after the items: written rows changed, every other row as it was.

    With ``honour_postcondition`` rolled-back rows carry their restored values (version + 2);
    without it every version match carries the written fee, as the write itself leaves it.
    ``only_changed`` returns just the written rows, the delta a run stores.
    """
    if honour_postcondition:
        changes = evaluated.filter(F.col("state").isin("APPLIED", "ROLLED_BACK")).select(
            "payment_id", F.col("fee_bps").alias("n_fee_bps"), F.col("fee_cents").alias("n_fee_cents"),
            F.col("merchant_net_cents").alias("n_net"), F.col("row_version").alias("n_row_version"))
    else:
        changes = evaluated.filter(~F.col("conflict")).select(
            "payment_id", F.col("w_fee_bps").alias("n_fee_bps"), F.col("w_fee_cents").alias("n_fee_cents"),
            F.col("w_net_cents").alias("n_net"), (F.col("expected_row_version") + 1).alias("n_row_version"))
    changed = F.col("n_row_version").isNotNull()
    if only_changed:
        # Only the written payments are looked up, before de-duplicating, so a run costs in
        # proportion to its plan rather than to the payments table.
        touched = payments.join(changes.select("payment_id"), "payment_id", "left_semi")
        merged = distinct_payments(touched).join(changes, "payment_id", "inner")
    else:
        merged = distinct_payments(payments).join(changes, "payment_id", "left")
    out = {c: F.col(c) for c in PAYMENT_COLUMNS}
    out["fee_bps"] = F.when(changed, F.col("n_fee_bps")).otherwise(F.col("fee_bps"))
    out["fee_cents"] = F.when(changed, F.col("n_fee_cents")).otherwise(F.col("fee_cents"))
    out["merchant_net_cents"] = F.when(changed, F.col("n_net")).otherwise(F.col("merchant_net_cents"))
    out["row_version"] = F.when(changed, F.col("n_row_version")).otherwise(F.col("row_version"))
    out["updated_at"] = F.when(changed, as_of).otherwise(F.col("updated_at"))
    return merged.select(*[expr.alias(name) for name, expr in out.items()])


def repair_postings(evaluated: DataFrame) -> DataFrame:
    """New ``REPAIR`` legs: ``PLATFORM_FEE +delta`` and ``MERCHANT -delta``, once per job."""
    legs = F.array(
        F.when(F.col("new_fee_leg"), F.struct(F.lit("PLATFORM_FEE").alias("account"),
                                              F.col("delta").alias("amount_cents"))),
        F.when(F.col("new_merchant_leg"), F.struct(F.lit("MERCHANT").alias("account"),
                                                   (-F.col("delta")).alias("amount_cents"))))
    rows = evaluated.filter(~F.col("conflict")).select("job_id", "payment_id", F.inline(F.array_compact(legs)))
    return rows.select("payment_id", "account", "amount_cents", F.lit("REPAIR").alias("entry_kind"),
                       F.col("job_id").alias("repair_job_id"))


def rollback_postings(evaluated: DataFrame) -> DataFrame:
    """The two inverse ``ROLLBACK`` legs of each rolled-back item, once per job."""
    legs = F.array_compact(F.array(
        F.when(F.col("new_fee_undo"), F.struct(F.lit("PLATFORM_FEE").alias("account"),
                                               (-F.col("delta")).alias("amount_cents"))),
        F.when(F.col("new_merchant_undo"), F.struct(F.lit("MERCHANT").alias("account"),
                                                    F.col("delta").alias("amount_cents")))))
    rows = evaluated.filter(F.col("state") == "ROLLED_BACK").select("job_id", "payment_id", F.inline(legs))
    return rows.select("payment_id", "account", "amount_cents", F.lit("ROLLBACK").alias("entry_kind"),
                       F.col("job_id").alias("repair_job_id"))


def as_ledger_rows(postings: DataFrame, created_at: Column) -> DataFrame:
    """Postings in the ledger layout; the entry id is derived from the leg's natural key."""
    return postings.select(
        natural_uuid(F.lit("ledger"), "payment_id", "account", "entry_kind", "repair_job_id").alias("entry_id"),
        "payment_id", "account", "amount_cents", "entry_kind", "repair_job_id", created_at.alias("created_at"))


def repair_postcondition(evaluated: DataFrame) -> DataFrame:
    """Each written item: planned rate and fee, the net equation, and a zero ledger sum."""
    return evaluated.filter(~F.col("conflict")).select("job_id", "payment_id", "ledger_sum", "valid")


def compensating_rollback(evaluated: DataFrame) -> DataFrame:
    """Restored payments of the items whose postcondition failed."""
    return evaluated.filter(F.col("state") == "ROLLED_BACK").select(
        "job_id", "payment_id", "fee_bps", "fee_cents", "merchant_net_cents", "row_version", "state", "error")


def item_outcomes(items: DataFrame, evaluated: DataFrame, job_id: str) -> DataFrame:
    """Every item of the job after the run: finished items keep theirs, pending ones take the outcome."""
    outcome = evaluated.select("payment_id", F.col("state").alias("o_state"), F.col("error").alias("o_error"))
    job_items = items.filter(F.col("job_id") == F.lit(job_id))
    merged = job_items.join(outcome, "payment_id", "left")
    pending = F.col("state") == "PENDING"
    return merged.select(
        "job_id", "payment_id",
        F.when(pending & F.col("o_state").isNotNull(), F.col("o_state")).otherwise(F.col("state")).alias("state"),
        F.when(pending & F.col("o_state").isNotNull(), F.col("o_error"))
        .when(F.col("state") == "APPLYING", F.lit(None)).otherwise(F.col("error")).alias("error"))


def restoration_check(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Whether each rolled-back payment carries exactly its business state from before the repair."""
    rolled = items.filter(F.col("state") == "ROLLED_BACK").select("job_id", "payment_id", "before_image")
    ids = rolled.select("payment_id")
    current = distinct_payments(payments.join(ids, "payment_id", "left_semi")).select(
        "payment_id", F.lit(True).alias("_exists"), "fee_bps", "fee_cents", "merchant_net_cents",
        "captured_cents", "refunded_cents")
    pairs = (("fee_bps", "feeBps"), ("fee_cents", "feeCents"), ("merchant_net_cents", "merchantNetCents"),
             ("captured_cents", "capturedCents"), ("refunded_cents", "refundedCents"))
    same = F.col("_exists").isNotNull()
    for column, field in pairs:
        same = same & F.col(column).eqNullSafe(F.col(f"before_image.{field}"))
    joined = rolled.join(current, "payment_id", "left")
    return joined.select("job_id", "payment_id", F.coalesce(same, F.lit(False)).alias("restored"))


RESTORATION_CHECK_SQL = """
SELECT i.job_id, i.payment_id,
       coalesce(p.payment_id IS NOT NULL
                AND p.fee_bps = i.before_image.feeBps AND p.fee_cents = i.before_image.feeCents
                AND p.merchant_net_cents = i.before_image.merchantNetCents
                AND p.captured_cents = i.before_image.capturedCents
                AND p.refunded_cents = i.before_image.refundedCents, false) AS restored
FROM repair_items i LEFT JOIN (SELECT DISTINCT * FROM payments) p ON p.payment_id = i.payment_id
WHERE i.state = 'ROLLED_BACK'
"""


def items_after(items: DataFrame, outcomes: DataFrame, job_id: str) -> DataFrame:
    """Every item, the job's items carrying the state ``outcomes`` gives them."""
    states = outcomes.filter(F.col("job_id") == F.lit(job_id)).select(
        "job_id", "payment_id", F.col("state").alias("_after"))
    return (items.join(states, ["job_id", "payment_id"], "left")
            .withColumn("state", F.coalesce(F.col("_after"), F.col("state"))).drop("_after"))


def _flat_sql(image: str, prefix: str) -> str:
    from ledgermend.schemas import IMAGE_VALUE_FIELDS

    return ", ".join(f"{image}.{field} AS {prefix}_{column}" for field, column, _ in IMAGE_VALUE_FIELDS)


# The corrected payments table in SQL, without the run-time updated_at column: a pending item
# of the running job whose expected version matches takes the after-image's money fields.
APPLY_REPAIR_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
i AS (
  SELECT DISTINCT payment_id, expected_row_version, after_image.feeBps AS fee_bps, after_image.feeCents AS fee_cents,
         after_image.merchantNetCents AS net
  FROM repair_items
  WHERE state = 'PENDING' AND job_id = (SELECT job_id FROM repair_jobs WHERE status = 'RUNNING'))
SELECT p.payment_id, p.merchant_id, p.amount_cents,
       CASE WHEN i.payment_id IS NULL THEN p.fee_bps ELSE i.fee_bps END AS fee_bps,
       CASE WHEN i.payment_id IS NULL THEN p.fee_cents ELSE i.fee_cents END AS fee_cents,
       CASE WHEN i.payment_id IS NULL THEN p.merchant_net_cents ELSE i.net END AS merchant_net_cents,
       p.status, p.captured_cents, p.refunded_cents, p.code_version, p.config_version,
       CASE WHEN i.payment_id IS NULL THEN p.row_version ELSE p.row_version + 1 END AS row_version
FROM p LEFT JOIN i ON i.payment_id = p.payment_id AND i.expected_row_version = p.row_version
"""


RUNNABLE_ITEMS_SQL = f"""
SELECT job_id, payment_id, repair_key, partition_id, expected_row_version,
       {_flat_sql("before_image", "before")}, {_flat_sql("after_image", "after")}, state, attempt_count
FROM repair_items
WHERE job_id = (SELECT job_id FROM repair_jobs WHERE status = 'RUNNING') AND state = 'PENDING'
"""

# The running job's pending items evaluated in SQL: conflicts, new legs, ledger sums, validity.
EVALUATION_TEMPLATE = """
WITH j AS (SELECT job_id FROM repair_jobs WHERE status = 'RUNNING'),
i AS (SELECT * FROM repair_items WHERE job_id = (SELECT job_id FROM j) AND state IN ({states})),
p AS (SELECT DISTINCT payment_id, fee_bps, fee_cents, merchant_net_cents, captured_cents, refunded_cents,
             row_version FROM payments),
e AS (SELECT i.*, p.payment_id AS p_id, p.fee_cents AS cur_fee, p.fee_bps AS cur_bps,
             p.merchant_net_cents AS cur_net, p.captured_cents AS cur_captured, p.refunded_cents AS cur_refunded,
             p.row_version AS cur_version,
             p.payment_id IS NULL OR p.row_version <> i.expected_row_version AS conflict
      FROM i LEFT JOIN p ON p.payment_id = i.payment_id),
legs AS (SELECT e.payment_id, a.account, CASE WHEN a.account = 'PLATFORM_FEE' THEN 1 ELSE -1 END
                * (e.after_image.feeCents - e.cur_fee) AS amount_cents, e.job_id
         FROM e, (VALUES ('PLATFORM_FEE'), ('MERCHANT')) a(account) WHERE NOT e.conflict),
new_legs AS (SELECT * FROM legs l WHERE NOT EXISTS (
               SELECT 1 FROM ledger_entries x WHERE x.payment_id = l.payment_id AND x.account = l.account
                 AND x.entry_kind = 'REPAIR' AND x.repair_job_id = l.job_id)),
prior AS (SELECT payment_id, sum(amount_cents) AS s
          FROM (SELECT DISTINCT ON (entry_id) entry_id, payment_id, amount_cents FROM ledger_entries)
          WHERE payment_id IN (SELECT payment_id FROM i) GROUP BY payment_id),
added AS (SELECT payment_id, sum(amount_cents) AS s FROM new_legs GROUP BY payment_id),
v AS (SELECT e.*, CAST(coalesce(prior.s, 0) + coalesce(added.s, 0) AS BIGINT) AS ledger_sum
      FROM e LEFT JOIN prior ON prior.payment_id = e.payment_id LEFT JOIN added ON added.payment_id = e.payment_id),
r AS (SELECT v.*, NOT conflict AND after_image.merchantNetCents = cur_captured - cur_refunded - after_image.feeCents
                  AND ledger_sum = 0 AS valid FROM v)
"""
_EVALUATION_SQL = EVALUATION_TEMPLATE.format(states="'PENDING'")

# Each evaluated item's outcome and the payment's money fields and version after it.
RUN_OUTCOMES_SELECT = """
SELECT DISTINCT job_id, payment_id,
       CASE WHEN conflict THEN 'CONFLICT' WHEN valid THEN 'APPLIED' ELSE 'ROLLED_BACK' END AS state,
       CASE WHEN conflict THEN 'row version changed' WHEN valid THEN NULL ELSE 'postcondition failed' END AS error,
       CASE WHEN conflict THEN cur_bps WHEN valid THEN after_image.feeBps ELSE before_image.feeBps END AS fee_bps,
       CASE WHEN conflict THEN cur_fee WHEN valid THEN after_image.feeCents ELSE before_image.feeCents END
         AS fee_cents,
       CASE WHEN conflict THEN cur_net WHEN valid THEN after_image.merchantNetCents
            ELSE before_image.merchantNetCents END AS merchant_net_cents,
       CASE WHEN conflict THEN cur_version WHEN valid THEN expected_row_version + 1
            ELSE expected_row_version + 2 END AS row_version
FROM r
"""

# A run takes the running job's pending items to their outcomes.
REPAIR_RUN_SQL = _EVALUATION_SQL + RUN_OUTCOMES_SELECT

# A resume at the run's clock releases every stale claim, so pending and claimed items both run.
REPAIR_RESUME_SQL = EVALUATION_TEMPLATE.format(states="'PENDING', 'APPLYING'") + RUN_OUTCOMES_SELECT

DETECT_CONFLICTS_SQL = _EVALUATION_SQL + """
SELECT job_id, payment_id, expected_row_version, cur_version AS current_row_version, 'CONFLICT' AS state,
       'row version changed' AS error
FROM r WHERE conflict
"""

REPAIR_POSTINGS_SQL = _EVALUATION_SQL + """
SELECT payment_id, account, CAST(amount_cents AS BIGINT) AS amount_cents, 'REPAIR' AS entry_kind,
       job_id AS repair_job_id
FROM new_legs
"""

REPAIR_POSTCONDITION_SQL = _EVALUATION_SQL + """
SELECT job_id, payment_id, ledger_sum, valid FROM r WHERE NOT conflict
"""

COMPENSATING_ROLLBACK_SQL = _EVALUATION_SQL + """
SELECT job_id, payment_id, before_image.feeBps AS fee_bps, before_image.feeCents AS fee_cents,
       before_image.merchantNetCents AS merchant_net_cents, expected_row_version + 2 AS row_version,
       'ROLLED_BACK' AS state, 'postcondition failed' AS error
FROM r WHERE NOT conflict AND NOT valid
"""

ITEM_OUTCOMES_SQL = _EVALUATION_SQL + """
SELECT a.job_id, a.payment_id,
       CASE WHEN a.state = 'PENDING' THEN
              CASE WHEN r.conflict THEN 'CONFLICT' WHEN r.valid THEN 'APPLIED' ELSE 'ROLLED_BACK' END
            ELSE a.state END AS state,
       CASE WHEN a.state = 'PENDING' THEN
              CASE WHEN r.conflict THEN 'row version changed' WHEN r.valid THEN NULL ELSE 'postcondition failed' END
            WHEN a.state = 'APPLYING' THEN NULL ELSE a.error END AS error
FROM repair_items a LEFT JOIN r ON r.payment_id = a.payment_id
WHERE a.job_id = (SELECT job_id FROM j)
"""
