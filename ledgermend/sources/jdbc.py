"""Databases: a range-partitioned JDBC scan and a version-guarded write-back.

The scan is Spark's own partitioned JDBC reader. The write-back is the one place where
rows meet Python: each task opens its own connection from a caller-supplied factory (a
DB-API 2.0 module such as ``sqlite3`` or a PostgreSQL driver) and applies its share of the
plan item by item, because only the database can evaluate the row-version check at the
moment of the write.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgermend.schemas import CONFLICT_ERROR, ROLLBACK_ERROR
from ledgermend.session import ship_package


def partitioned_scan(spark: SparkSession, url: str, query: str, column: str, lower: int, upper: int,
                     partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``query`` (a table name or a parenthesised subquery with an alias) in parallel.

    ``lower`` and ``upper`` only set the stride of the ``partitions`` ranges over
    ``column``; they filter nothing, and rows outside them fall into the first or last
    range. Pick them from the column's real spread so that ranges stay even.
    """
    return spark.read.jdbc(url, query, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


OUTCOME = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("payment_id", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("fee_bps", T.IntegerType()), T.StructField("fee_cents", T.LongType()),
    T.StructField("merchant_net_cents", T.LongType()), T.StructField("row_version", T.LongType()),
])

# Tables the write-back expects in the live store, in the stored tables' column layout.
LIVE_SCHEMA = (
    "CREATE TABLE IF NOT EXISTS payments (payment_id TEXT PRIMARY KEY, merchant_id TEXT, amount_cents INTEGER, "
    "fee_bps INTEGER, fee_cents INTEGER, merchant_net_cents INTEGER, status TEXT, captured_cents INTEGER, "
    "refunded_cents INTEGER, code_version TEXT, config_version TEXT, row_version INTEGER, updated_at TEXT)",
    "CREATE TABLE IF NOT EXISTS ledger_entries (entry_id TEXT PRIMARY KEY, payment_id TEXT, account TEXT, "
    "amount_cents INTEGER, entry_kind TEXT, repair_job_id TEXT, created_at TEXT)",
    "CREATE UNIQUE INDEX IF NOT EXISTS ledger_leg ON ledger_entries (payment_id, account, entry_kind, repair_job_id)",
    "CREATE TABLE IF NOT EXISTS repair_outcomes (repair_key TEXT PRIMARY KEY, job_id TEXT, payment_id TEXT, "
    "state TEXT, error TEXT, fee_bps INTEGER, fee_cents INTEGER, merchant_net_cents INTEGER, row_version INTEGER)",
)


def _apply_item(cur, item, stamp: str, bad_fee: Callable[[Any], int] | None) -> tuple:
    """One item in the caller's transaction; returns the outcome row (also stored by repair key)."""
    cur.execute("SELECT job_id, payment_id, state, error, fee_bps, fee_cents, merchant_net_cents, row_version "
                "FROM repair_outcomes WHERE repair_key = ?", (item.repair_key,))
    done = cur.fetchone()
    if done is not None:
        return tuple(done)
    fee = int(bad_fee(item) if bad_fee is not None else item.after_fee_cents)
    net = int(item.after_captured_cents - item.after_refunded_cents - fee)
    cur.execute("SELECT fee_cents FROM payments WHERE payment_id = ?", (item.payment_id,))
    found = cur.fetchone()
    if found is not None:
        cur.execute("UPDATE payments SET fee_bps = ?, fee_cents = ?, merchant_net_cents = ?, "
                    "row_version = row_version + 1, updated_at = ? WHERE payment_id = ? AND row_version = ?",
                    (int(item.after_fee_bps), fee, net, stamp, item.payment_id, int(item.expected_row_version)))
    if found is None or cur.rowcount != 1:
        cur.execute("SELECT fee_bps, fee_cents, merchant_net_cents, row_version FROM payments WHERE payment_id = ?",
                    (item.payment_id,))
        now = cur.fetchone() or (None, None, None, None)
        out = (item.job_id, item.payment_id, "CONFLICT", CONFLICT_ERROR, *now)
    else:
        delta = fee - int(found[0])
        for account, amount in (("PLATFORM_FEE", delta), ("MERCHANT", -delta)):
            cur.execute("INSERT OR IGNORE INTO ledger_entries VALUES (?, ?, ?, ?, 'REPAIR', ?, ?)",
                        (f"{item.repair_key}:{account}:REPAIR", item.payment_id, account, amount, item.job_id, stamp))
        cur.execute("SELECT fee_bps, fee_cents, merchant_net_cents, captured_cents, refunded_cents FROM payments "
                    "WHERE payment_id = ?", (item.payment_id,))
        bps, fee_now, net_now, captured, refunded = cur.fetchone()
        cur.execute("SELECT coalesce(sum(amount_cents), 0) FROM ledger_entries WHERE payment_id = ?",
                    (item.payment_id,))
        total = cur.fetchone()[0]
        valid = (bps == item.after_fee_bps and fee_now == item.after_fee_cents
                 and net_now == captured - refunded - fee_now and total == 0)
        version = int(item.expected_row_version) + 1
        if valid:
            out = (item.job_id, item.payment_id, "APPLIED", None, int(bps), int(fee_now), int(net_now), version)
        else:
            cur.execute("UPDATE payments SET fee_bps = ?, fee_cents = ?, merchant_net_cents = ?, "
                        "row_version = row_version + 1, updated_at = ? WHERE payment_id = ?",
                        (int(item.before_fee_bps), int(item.before_fee_cents), int(item.before_merchant_net_cents),
                         stamp, item.payment_id))
            for account, amount in (("PLATFORM_FEE", -delta), ("MERCHANT", delta)):
                cur.execute("INSERT OR IGNORE INTO ledger_entries VALUES (?, ?, ?, ?, 'ROLLBACK', ?, ?)",
                            (f"{item.repair_key}:{account}:ROLLBACK", item.payment_id, account, amount,
                             item.job_id, stamp))
            out = (item.job_id, item.payment_id, "ROLLED_BACK", ROLLBACK_ERROR, int(item.before_fee_bps),
                   int(item.before_fee_cents), int(item.before_merchant_net_cents), version + 1)
    cur.execute("INSERT INTO repair_outcomes VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", (item.repair_key, *out))
    return out


def guarded_write_back(runnable: DataFrame, connect: Callable[[], Any], stamp: str, partitions: int = 8,
                       bad_fee: Callable[[Any], int] | None = None) -> DataFrame:
    """Apply runnable items (flat before_/after_ columns) to a live database, one transaction each.

    Items are spread over ``partitions`` tasks by their repair partition; each task opens one
    connection. Per item, in one transaction: the row-version-guarded update, the two
    ``REPAIR`` legs (ignored when already present), the postcondition and, when it fails,
    the restore and two ``ROLLBACK`` legs, and the outcome stored under the repair key. A
    retried task finds its finished items' outcomes and returns them unchanged, so its own
    earlier write is never taken for a conflict.
    """
    ship_package(runnable.sparkSession)
    spread = runnable.repartition(partitions, "partition_id")

    def write(batches):
        conn = connect()
        try:
            for pdf in batches:
                out = []
                for item in pdf.itertuples(index=False):
                    cur = conn.cursor()
                    try:
                        out.append(_apply_item(cur, item, stamp, bad_fee))
                        conn.commit()
                    except Exception:
                        conn.rollback()
                        raise
                yield pd.DataFrame(out, columns=OUTCOME.fieldNames())
        finally:
            conn.close()

    return spread.mapInPandas(write, OUTCOME)
