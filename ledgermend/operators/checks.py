"""Integrity checks over whole tables: money invariants, balanced ledgers, keys, rules, references.

Each check returns the offending rows, not only a count, so an operator can see what to fix.
Exactly repeated rows (the tables promise that rows sharing a key are copies) count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.functions.scalars import side_by_side
from ledgermend.schemas import ACCOUNTS, ITEM_STATES, JOB_STATUSES, PAYMENT_STATUSES, TABLE_SCHEMAS


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment id; rows sharing an id are copies of each other."""
    return payments.dropDuplicates(["payment_id"])


def distinct_legs(ledger: DataFrame) -> DataFrame:
    """Ledger legs once per entry id.

    Copies collapse on each task before the shuffle, and the shuffle is on the entry id, so
    a payment holding a large share of all legs is spread over many tasks. The payment id is
    part of the key (copies share it) so that only a long stays outside it and the
    aggregate stays hash-based.
    """
    return ledger.select("payment_id", "entry_id", "amount_cents").dropDuplicates(["entry_id", "payment_id"])


def net_gap(p: str = "") -> Column:
    return F.col(f"{p}merchant_net_cents") - (
        F.col(f"{p}captured_cents") - F.col(f"{p}refunded_cents") - F.col(f"{p}fee_cents"))


def payment_invalid(p: str = "") -> Column:
    """The money invariants: net equation, capture within amount, refund within capture."""
    return ((net_gap(p) != 0)
            | ~F.col(f"{p}captured_cents").between(F.lit(0), F.col(f"{p}amount_cents"))
            | ~F.col(f"{p}refunded_cents").between(F.lit(0), F.col(f"{p}captured_cents")))


def invalid_payments(payments: DataFrame) -> DataFrame:
    """Payments whose money fields break the invariants, with the gap in the net equation."""
    return (payments.filter(payment_invalid())
            .select("payment_id", net_gap().alias("net_gap"))
            .dropDuplicates(["payment_id"]))


INVALID_PAYMENTS_SQL = """
SELECT DISTINCT payment_id,
       merchant_net_cents - (captured_cents - refunded_cents - fee_cents) AS net_gap
FROM payments
WHERE merchant_net_cents <> captured_cents - refunded_cents - fee_cents
   OR captured_cents NOT BETWEEN 0 AND amount_cents
   OR refunded_cents NOT BETWEEN 0 AND captured_cents
"""


def ledger_sums(ledger: DataFrame) -> DataFrame:
    """Sum of each payment's legs, every entry id counted once.

    The sum is aggregated partially on every task before its shuffle on the payment id, so
    even a payment with a third of all legs sends one partial sum per task.
    """
    return distinct_legs(ledger).groupBy("payment_id").agg(F.sum("amount_cents").alias("total_cents"))


def unbalanced_ledgers(ledger: DataFrame) -> DataFrame:
    """Payments whose legs do not sum to zero; payments without legs do not appear."""
    return ledger_sums(ledger).filter(F.col("total_cents") != 0)


UNBALANCED_LEDGERS_SQL = """
SELECT payment_id, CAST(sum(amount_cents) AS BIGINT) AS total_cents
FROM (SELECT DISTINCT ON (entry_id) entry_id, payment_id, amount_cents FROM ledger_entries)
GROUP BY payment_id
HAVING sum(amount_cents) <> 0
"""


def duplicate_lineage(lineage: DataFrame) -> DataFrame:
    """Event ids stored more than once, with the number of stored rows."""
    return (lineage.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


DUPLICATE_LINEAGE_SQL = """
SELECT event_id, count(*) AS copies FROM record_lineage GROUP BY event_id HAVING count(*) > 1
"""


def remaining_wrong_fees(payments: DataFrame, target_bps: int = 290) -> DataFrame:
    """Number of payments anywhere in the table whose rate differs from the target."""
    return (payments.filter(F.col("fee_bps") != F.lit(target_bps))
            .agg(F.count_distinct("payment_id").alias("wrong_fees")))


REMAINING_WRONG_FEES_SQL = """
SELECT count(DISTINCT payment_id) AS wrong_fees FROM payments WHERE fee_bps <> 290
"""


def account_balance_mismatches(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Payment accounts whose ledger total disagrees with the payment's own money fields.

    Captures, refunds, repairs and rollbacks all keep three balances per payment: the
    ``CUSTOMER`` legs sum to refunded minus captured, ``MERCHANT`` legs to the merchant net
    and ``PLATFORM_FEE`` legs to the fee. The invariant checks test only that all legs sum
    to zero, which a fee moved to the wrong account passes. One row per payment and
    account that disagrees; an account without legs counts as 0. Legs are summed per
    (payment, account) with partial aggregation, so a payment with a large share of all
    legs sends one partial sum per task.
    """
    rows = payments.select("payment_id", "captured_cents", "refunded_cents", "fee_cents",
                           "merchant_net_cents").dropDuplicates()
    expected = rows.select("payment_id", F.inline(F.array(
        F.struct(F.lit("CUSTOMER").alias("account"),
                 (F.col("refunded_cents") - F.col("captured_cents")).alias("expected_cents")),
        F.struct(F.lit("MERCHANT").alias("account"), F.col("merchant_net_cents").alias("expected_cents")),
        F.struct(F.lit("PLATFORM_FEE").alias("account"), F.col("fee_cents").alias("expected_cents")))))
    legs = ledger.select("entry_id", "payment_id", "account", "amount_cents").dropDuplicates()
    sums = legs.groupBy("payment_id", "account").agg(F.sum("amount_cents").alias("_ledger"))
    ledger_cents = F.coalesce(F.col("_ledger"), F.lit(0)).cast("long")
    return (expected.join(sums, ["payment_id", "account"], "left")
            .select("payment_id", "account", ledger_cents.alias("ledger_cents"),
                    F.col("expected_cents").cast("long").alias("expected_cents"))
            .filter(F.col("ledger_cents") != F.col("expected_cents")))


ACCOUNT_BALANCE_MISMATCHES_SQL = """
WITH p AS (SELECT DISTINCT payment_id, captured_cents, refunded_cents, fee_cents, merchant_net_cents FROM payments),
e AS (SELECT payment_id, 'CUSTOMER' AS account, refunded_cents - captured_cents AS expected FROM p
      UNION ALL SELECT payment_id, 'MERCHANT', merchant_net_cents FROM p
      UNION ALL SELECT payment_id, 'PLATFORM_FEE', fee_cents FROM p),
s AS (SELECT payment_id, account, sum(amount_cents) AS ledger_cents
      FROM (SELECT DISTINCT entry_id, payment_id, account, amount_cents FROM ledger_entries) GROUP BY payment_id, account)
SELECT e.payment_id, e.account, CAST(coalesce(s.ledger_cents, 0) AS BIGINT) AS ledger_cents,
       CAST(e.expected AS BIGINT) AS expected_cents
FROM e LEFT JOIN s ON s.payment_id = e.payment_id AND s.account = e.account
WHERE coalesce(s.ledger_cents, 0) <> e.expected
"""


def invariant_validation(payments: DataFrame, ledger: DataFrame, lineage: DataFrame) -> DataFrame:
    """The three invariant counts in one row and ``valid`` when all are zero.

    The fee formula and wrong rates are not part of it; report them next to it.
    """
    counts = side_by_side(invalid_payments(payments).agg(F.count(F.lit(1)).alias("invalid_payments")),
                          unbalanced_ledgers(ledger).agg(F.count(F.lit(1)).alias("unbalanced_ledgers")),
                          duplicate_lineage(lineage).agg(F.count(F.lit(1)).alias("duplicate_lineage")))
    return counts.withColumn(
        "valid", (F.col("invalid_payments") == 0) & (F.col("unbalanced_ledgers") == 0)
        & (F.col("duplicate_lineage") == 0))


INVARIANT_VALIDATION_SQL = f"""
WITH i AS (SELECT count(*) AS n FROM ({INVALID_PAYMENTS_SQL})),
     u AS (SELECT count(*) AS n FROM ({UNBALANCED_LEDGERS_SQL})),
     d AS (SELECT count(*) AS n FROM ({DUPLICATE_LINEAGE_SQL}))
SELECT i.n AS invalid_payments, u.n AS unbalanced_ledgers, d.n AS duplicate_lineage,
       (i.n = 0 AND u.n = 0 AND d.n = 0) AS valid
FROM i, u, d
"""

# Primary and unique keys of the stored tables.
TABLE_KEYS = (
    ("payments", ("payment_id",)),
    ("ledger_entries", ("entry_id",)),
    ("ledger_entries", ("payment_id", "account", "entry_kind", "repair_job_id")),
    ("outbox_events", ("sequence_id",)),
    ("outbox_events", ("event_id",)),
    ("record_lineage", ("event_id",)),
    ("repair_items", ("job_id", "payment_id")),
    ("repair_items", ("repair_key",)),
)


def duplicate_key_values(table_name: str, frame: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Values of one key held by two or more rows; rows with a null key column are exempt."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return (frame.filter(present).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
                    F.concat_ws(":", *[F.col(c).cast("string") for c in key]).alias("key_value"),
                    "rows"))


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every key value of :data:`TABLE_KEYS` held by more than one row, exact repeats included."""
    parts = [duplicate_key_values(name, tables[name], key) for name, key in TABLE_KEYS]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{",".join(key)}' AS key_name,
           concat_ws(':', {", ".join(f"CAST({c} AS VARCHAR)" for c in key)}) AS key_value, count(*) AS rows
        FROM {name} WHERE {" AND ".join(f"{c} IS NOT NULL" for c in key)}
        GROUP BY {", ".join(key)} HAVING count(*) > 1"""
    for name, key in TABLE_KEYS)

# Declared column rules per table: (rule name, condition a valid row satisfies).
PAYMENT_RULES = (
    ("amount_positive", "amount_cents > 0"),
    ("fee_bps_range", "fee_bps BETWEEN 0 AND 10000"),
    ("fee_nonnegative", "fee_cents >= 0"),
    ("captured_range", "captured_cents BETWEEN 0 AND amount_cents"),
    ("refunded_range", "refunded_cents BETWEEN 0 AND captured_cents"),
    ("net_equation", "merchant_net_cents = captured_cents - refunded_cents - fee_cents"),
    ("status_enum", "status IN ({})".format(", ".join(f"'{s}'" for s in PAYMENT_STATUSES))),
)
LEDGER_RULES = (("account_enum", "account IN ({})".format(", ".join(f"'{a}'" for a in ACCOUNTS))),)
JOB_RULES = (("job_status_enum", "status IN ({})".format(", ".join(f"'{s}'" for s in JOB_STATUSES))),)
ITEM_RULES = (("item_state_enum", "state IN ({})".format(", ".join(f"'{s}'" for s in ITEM_STATES))),)

# Columns that may hold nulls; every other column is required.
NULLABLE = {
    "payments": (),
    "ledger_entries": ("repair_job_id",),
    "repair_jobs": ("started_at", "completed_at"),
    "repair_items": ("worker_id", "claimed_at", "completed_at", "error"),
}
ROW_IDS = {
    "payments": "payment_id",
    "ledger_entries": "entry_id",
    "repair_jobs": "job_id",
    "repair_items": "concat(job_id, ':', payment_id)",
}
RULES = {"payments": PAYMENT_RULES, "ledger_entries": LEDGER_RULES,
         "repair_jobs": JOB_RULES, "repair_items": ITEM_RULES}


def _violations(table_name: str, frame: DataFrame) -> DataFrame:
    required = [c for c in frame.columns if c not in NULLABLE[table_name]]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    # A rule whose inputs are null evaluates to null, and when(null) adds no name: nulls fail only not_null.
    broken = [F.when(~F.expr(cond), F.lit(rule)) for rule, cond in RULES[table_name]]
    broken.append(F.when(any_null, F.lit("not_null")))
    return (frame.select(F.expr(ROW_IDS[table_name]).alias("row_id"),
                         F.explode(F.array_compact(F.array(*broken))).alias("rule"))
            .select(F.lit(table_name).alias("table_name"), "row_id", "rule"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Each (table, row, rule) broken by a row of the payment, ledger, job or item tables."""
    parts = [_violations(name, tables[name]) for name in RULES]
    return reduce(DataFrame.unionByName, parts).distinct()


def _violation_sql(table_name: str, columns: list[str]) -> str:
    required = [c for c in columns if c not in NULLABLE[table_name]]
    arms = [f"SELECT '{table_name}' AS table_name, {ROW_IDS[table_name]} AS row_id, '{rule}' AS rule "
            f"FROM {table_name} WHERE NOT ({cond})" for rule, cond in RULES[table_name]]
    arms.append(f"SELECT '{table_name}', {ROW_IDS[table_name]}, 'not_null' FROM {table_name} "
                f"WHERE {' OR '.join(f'{c} IS NULL' for c in required)}")
    return " UNION ".join(arms)


def constraint_violations_sql(columns: dict[str, list[str]]) -> str:
    """Oracle SQL for :func:`constraint_violations` given each table's column names."""
    return " UNION ".join(_violation_sql(name, columns[name]) for name in RULES)


def orphan_references(ledger: DataFrame, items: DataFrame, jobs: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows whose parent is missing: ledger to payment, item to job, item to payment."""
    payment_ids = payments.select(F.col("payment_id").alias("parent_id")).distinct()
    job_ids = jobs.select(F.col("job_id").alias("parent_id")).distinct()
    ledger_orphans = (ledger.select(F.col("entry_id").alias("child_id"), F.col("payment_id").alias("parent_id"))
                      .join(payment_ids, "parent_id", "left_anti")
                      .select(F.lit("ledger_payment").alias("relation"), "child_id", "parent_id"))
    item_ids = F.concat(F.col("job_id"), F.lit(":"), F.col("payment_id")).alias("child_id")
    item_job = (items.select(item_ids, F.col("job_id").alias("parent_id"))
                .join(job_ids, "parent_id", "left_anti")
                .select(F.lit("item_job").alias("relation"), "child_id", "parent_id"))
    item_payment = (items.select(item_ids, F.col("payment_id").alias("parent_id"))
                    .join(payment_ids, "parent_id", "left_anti")
                    .select(F.lit("item_payment").alias("relation"), "child_id", "parent_id"))
    return ledger_orphans.unionByName(item_job).unionByName(item_payment).dropDuplicates(["relation", "child_id"])


ORPHAN_REFERENCES_SQL = """
SELECT DISTINCT 'ledger_payment' AS relation, entry_id AS child_id, payment_id AS parent_id
FROM ledger_entries l WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = l.payment_id)
UNION
SELECT DISTINCT 'item_job', job_id || ':' || payment_id, job_id
FROM repair_items i WHERE NOT EXISTS (SELECT 1 FROM repair_jobs j WHERE j.job_id = i.job_id)
UNION
SELECT DISTINCT 'item_payment', job_id || ':' || payment_id, payment_id
FROM repair_items i WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id = i.payment_id)
"""


CONSTRAINT_VIOLATIONS_SQL = constraint_violations_sql({name: TABLE_SCHEMAS[name].fieldNames() for name in RULES})
