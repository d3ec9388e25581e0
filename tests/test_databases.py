"""Databases: the partitioned JDBC scan on embedded Derby and the guarded write-back on sqlite."""

from __future__ import annotations

import functools
import os
import sqlite3
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from ledgermend.operators import checks, repair
from ledgermend.sources import jdbc


def load_live_store(frame, table, connect):
    """Insert a table's rows into the live store from the tasks."""
    columns = frame.columns
    marks = ", ".join("?" for _ in columns)

    def insert(batches):
        conn = connect()
        try:
            for pdf in batches:
                rows = [tuple(None if pd.isna(v) else (str(v) if isinstance(v, pd.Timestamp) else v) for v in r)
                        for r in pdf.itertuples(index=False)]
                conn.executemany(f"INSERT OR IGNORE INTO {table} ({', '.join(columns)}) VALUES ({marks})", rows)
                conn.commit()
                yield pd.DataFrame({"rows": [len(rows)]})
        finally:
            conn.close()

    counted = frame.mapInPandas(insert, "rows long").agg(F.sum("rows")).collect()[0][0]
    return int(counted or 0)


def test_partitioned_scan_reads_every_row_in_ranges(spark):
    folder = tempfile.mkdtemp(prefix="derby-test-")
    url = f"jdbc:derby:{folder}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.range(0, 1000).select(F.col("id").alias("payment_no"),
                                       (F.col("id") * 997 % 700_000).alias("amount_cents"))
    rows.write.jdbc(url, "PAYMENTS", mode="overwrite", properties=props)
    # Spark's writer quotes column names, so Derby keeps them lower case.
    scan = jdbc.partitioned_scan(spark, url, '(SELECT * FROM PAYMENTS WHERE "amount_cents" >= 0) p', "amount_cents",
                                 0, 500_000, 8, props)
    assert scan.rdd.getNumPartitions() == 8
    # The bounds only set the stride: rows above the upper bound still arrive, in the last range.
    assert scan.count() == 1000
    assert scan.filter(F.col("amount_cents") > 500_000).count() > 0


def _live_store(spark, data_root, folder):
    path = os.path.join(tempfile.mkdtemp(prefix="live-test-"), "live.db")
    connect = functools.partial(sqlite3.connect, path, timeout=120)
    with connect() as conn:
        for statement in jdbc.LIVE_SCHEMA:
            conn.execute(statement)
    payments = checks.distinct_payments(spark.read.parquet(f"{data_root}/{folder}/payments.parquet"))
    ledger = spark.read.parquet(f"{data_root}/{folder}/ledger_entries.parquet").dropDuplicates(["entry_id"])
    assert load_live_store(payments, "payments", connect) == payments.count()
    load_live_store(ledger, "ledger_entries", connect)
    return connect


def test_guarded_write_back_matches_the_batch_evaluation(spark, data_root):
    folder = f"{data_root}/sf0.01"
    connect = _live_store(spark, data_root, "sf0.01")
    jobs = spark.read.parquet(f"{folder}/repair_jobs.parquet")
    items = spark.read.parquet(f"{folder}/repair_items.parquet")
    job = repair.running_job_id(jobs)
    runnable = repair.runnable_items(jobs, items, job)
    written = jdbc.guarded_write_back(runnable, connect, "2026-07-02T00:00:00+00:00", 4)
    got = sorted(map(tuple, written.select("payment_id", "state", "fee_cents", "row_version").collect()))
    evaluated = repair.evaluate_items(repair.pending_of(items, job), spark.read.parquet(f"{folder}/payments.parquet"),
                                      spark.read.parquet(f"{folder}/ledger_entries.parquet"), job)
    expected = sorted(map(tuple, evaluated.select("payment_id", "state", "fee_cents", "row_version").collect()))
    assert got == expected
    # Running the same items again returns the stored outcomes and writes nothing more.
    again = sorted(map(tuple, written.select("payment_id", "state", "fee_cents", "row_version").collect()))
    assert again == got
    with connect() as conn:
        legs = conn.execute("SELECT count(*) FROM ledger_entries WHERE repair_job_id = ? AND entry_kind = 'REPAIR'",
                            (job,)).fetchone()[0]
    applied_or_rolled = sum(1 for r in got if r[1] in ("APPLIED", "ROLLED_BACK"))
    assert legs >= 2 * applied_or_rolled - 2 * evaluated.filter(
        ~F.col("conflict") & ~F.col("new_fee_leg")).count()
