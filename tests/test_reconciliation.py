"""Payments rebuilt from commands and repairs, on small rows and on the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparing import rows_of
from ledgermend import commands
from ledgermend.operators.reconciliation import COMPARED, expected_payments, payment_history, payment_reconciliation
from ledgermend.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
ITEMS = ("job_id string, payment_id string, expected_row_version long, state string, "
         "after_image struct<feeBps int>")


def command(seq, name, pid, amount=None, bps=None):
    return (seq, name, pid, "m1", amount, bps, "app-1", "cfg", seq, T0)


def test_repairs_take_effect_at_the_version_they_expect(spark):
    log = spark.createDataFrame([
        # Captured at version 0, repaired to 1, refunded to 2.
        command(1, "DIRECT_CAPTURE", "p1", 10_000, 790), command(2, "REFUND", "p1", 1_000),
        # The repair comes before the capture, whose rate replaces it.
        command(3, "AUTHORIZE", "p2", 10_000), command(4, "CAPTURE", "p2", bps=790),
        # Rolled back from 0 to 2; version 1 is never seen, 2 is.
        command(5, "DIRECT_CAPTURE", "p3", 10_000, 790),
        # Never at the expected version, and a conflict that does nothing.
        command(6, "DIRECT_CAPTURE", "p4", 10_000, 790),
    ], TABLE_SCHEMAS["payment_commands"])
    items = spark.createDataFrame([
        ("j1", "p1", 0, "APPLIED", (290,)), ("j2", "p1", 0, "APPLIED", (100,)), ("j1", "p2", 0, "APPLIED", (290,)),
        ("j1", "p3", 0, "ROLLED_BACK", (290,)), ("j2", "p3", 1, "APPLIED", (100,)), ("j3", "p3", 2, "APPLIED", (200,)),
        ("j1", "p4", 5, "APPLIED", (290,)), ("j2", "p4", 0, "CONFLICT", (290,))], ITEMS)
    expected = expected_payments(log, items)
    found = {r["payment_id"]: (r["fee_bps"], r["fee_cents"], r["row_version"]) for r in expected.collect()}
    assert found == {"p1": (290, 261, 2), "p2": (790, 790, 2), "p3": (200, 200, 3), "p4": (790, 790, 0)}


def test_lost_unexplained_and_changed_payments_are_told_apart(spark):
    log = spark.createDataFrame([command(n, "DIRECT_CAPTURE", f"p{n}", 10_000, 290) for n in (1, 2, 3)],
                                TABLE_SCHEMAS["payment_commands"])
    right = ("m1", 10_000, 290, 290, 9_710, "CAPTURED", 10_000, 0, "app-1", "cfg", 0, T0)
    wrong = ("M1", 10_000, 790, 290, 9_710, "CAPTURED", 10_000, 0, "app-1", "cfg", 0, T0)
    payments = spark.createDataFrame([("p1", *right), ("p1", *right), ("p2", *wrong), ("stranger", *right)],
                                     TABLE_SCHEMAS["payments"])
    found = payment_reconciliation(log, spark.createDataFrame([], ITEMS), payments).collect()
    assert sorted((r["payment_id"], r["finding"], r["differing"], r["merchant_id"]) for r in found) == [
        ("p2", "CHANGED", "fee_bps,merchant_id", "m1"), ("p3", "MISSING", None, "m1"),
        ("stranger", "UNEXPLAINED", None, None)]


def test_most_stored_payments_are_explained(spark, data_root):
    data = f"{data_root}/sf0.01"
    found = commands.payment_reconciliation(spark, data).groupBy("finding", "differing").count().collect()
    stored = commands._t(spark, data).payments.select("payment_id").distinct().count()
    assert 0 < sum(r["count"] for r in found) < stored / 20, found


def test_history_shows_what_was_charged_between_commands_and_repairs(spark):
    def at(hour):
        return T0.replace(hour=hour)

    def timed(row, hour):
        return (*row[:-1], at(hour))

    log = spark.createDataFrame([
        timed(command(1, "DIRECT_CAPTURE", "p1", 10_000, 790), 1), timed(command(2, "REFUND", "p1", 1_000), 5),
        # This clock runs behind, so the version begins with the one ahead of it.
        timed(command(3, "REFUND", "p1", 9_000), 4), timed(command(4, "REFUND", "p1", 1), 6),
        timed(command(5, "AUTHORIZE", "p2", 10_000), 1), timed(command(6, "CAPTURE", "p2", bps=790), 5),
        timed(command(7, "DIRECT_CAPTURE", "p3", 10_000, 790), 1), timed(command(7, "DIRECT_CAPTURE", "p3", 10_000, 790), 1),
    ], TABLE_SCHEMAS["payment_commands"])
    items = spark.createDataFrame([
        ("j1", "p1", 0, "APPLIED", (290,), at(3)), ("j1", "p2", 0, "APPLIED", (290,), at(3)),
        ("j1", "p3", 0, "ROLLED_BACK", (290,), None), ("j2", "p3", 2, "APPLIED", (200,), at(8)),
        ("j2", "p3", 2, "APPLIED", (200,), at(8)), ("j1", "stranger", 0, "APPLIED", (290,), at(3))],
        ITEMS + ", completed_at timestamp")
    rows = payment_history(log, items).selectExpr(
        "payment_id", "row_version", "change", "hour(valid_from)", "hour(valid_to)", "fee_bps", "fee_cents",
        "merchant_net_cents", "status").collect()
    assert sorted(map(tuple, rows)) == [
        ("p1", 0, "DIRECT_CAPTURE", 1, 3, 790, 790, 9_210, "CAPTURED"),
        ("p1", 1, "REPAIR", 3, 5, 290, 290, 9_710, "CAPTURED"),
        ("p1", 2, "REFUND", 5, 5, 290, 261, 8_739, "PARTIALLY_REFUNDED"),
        ("p1", 3, "REFUND", 5, None, 290, 0, 0, "REFUNDED"),
        ("p2", 0, "AUTHORIZE", 1, 3, 0, 0, 0, "AUTHORIZED"), ("p2", 1, "REPAIR", 3, 5, 290, 0, 0, "AUTHORIZED"),
        ("p2", 2, "CAPTURE", 5, None, 790, 790, 9_210, "CAPTURED"),
        ("p3", 0, "DIRECT_CAPTURE", 1, 1, 790, 790, 9_210, "CAPTURED"),
        ("p3", 2, "ROLLBACK", 1, 8, 790, 790, 9_210, "CAPTURED"), ("p3", 3, "REPAIR", 8, None, 200, 200, 9_800, "CAPTURED")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_versions_are_the_expected_payments(spark, data_root, folder):
    t = commands._t(spark, f"{data_root}/{folder}")
    history = commands.payment_history(spark, f"{data_root}/{folder}").cache()
    assert history.count() == history.select("payment_id", "row_version").distinct().count() > 0
    fields = ["payment_id", *[c for c in COMPARED if c in history.columns]]
    last = history.join(history.groupBy("payment_id").agg(F.max("row_version").alias("row_version")),
                        ["payment_id", "row_version"])
    assert last.filter("valid_to IS NOT NULL").isEmpty()
    assert rows_of(last.select(fields)) == rows_of(expected_payments(t.payment_commands, t.repair_items).select(fields))
