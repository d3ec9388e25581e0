"""Incident repair, reversal, missing legs and plan comparison, with small expected results."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgermend import commands
from ledgermend.operators import balances
from ledgermend.operators.repair import RepairRefused
from ledgermend.plans import comparison
from ledgermend.schemas import TABLE_SCHEMAS
from ledgermend.streaming import fee_watch

DAY = dt.datetime(2026, 6, 1, 23, 30, tzinfo=dt.timezone.utc)


def leg(entry, pid, account, amount, kind="CAPTURE", job=None, at=DAY):
    return (entry, pid, account, amount, kind, job, at)


def event(seq, pid, kind, **payload):
    return (seq, f"e{seq}", pid, kind, 1, "app-1", "cfg", json.dumps(payload), DAY, None)


def test_incident_is_repaired_once_and_a_new_plan_holds_only_rollbacks(spark, data_root):
    data, work = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="incident-test-")
    done = commands.incident_repair(spark, data, job_id="incident", work_dir=work).collect()
    assert done and {r["state"] for r in done} <= {"APPLIED", "ROLLED_BACK"}
    assert all(r["before_fee_bps"] != 290 for r in done)
    assert all(r["fee_bps"] == 290 for r in done if r["state"] == "APPLIED")
    again = commands.incident_repair(spark, data, job_id="incident", work_dir=work).collect()
    assert sorted(again) == sorted(done)
    left = {r["payment_id"] for r in commands.plan_preview(spark, data, work_dir=work).collect()}
    assert left == {r["payment_id"] for r in done if r["state"] == "ROLLED_BACK"}


def test_a_reversed_job_cannot_be_reversed_again(spark, data_root):
    data, work = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="reversal-test-")
    legs = commands._t(spark, data).ledger_entries.count()
    first = commands.repair_reversal(spark, data, work_dir=work)
    undone = first.filter("state = 'ROLLED_BACK'").count()
    assert undone > 0
    assert commands._t(spark, data, work).ledger_entries.count() == legs + 2 * undone
    restored = commands._t(spark, data, work).payments.dropDuplicates(["payment_id"]).join(
        first.filter("state = 'ROLLED_BACK'"), ["payment_id", "fee_bps", "fee_cents", "merchant_net_cents", "row_version"])
    assert restored.count() == undone
    assert commands.repair_reversal(spark, data, work_dir=work).filter("state = 'ROLLED_BACK'").count() == 0
    assert commands._t(spark, data, work).ledger_entries.count() == legs + 2 * undone
    with pytest.raises(RepairRefused):
        commands.repair_reversal(spark, data, job_id="no such job")


def test_missing_legs_are_posted_once(spark, data_root):
    data, work = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="backfill-test-")
    assert commands.ledger_backfill(spark, data, work_dir=work).count() > 0
    assert commands.ledger_backfill(spark, data, work_dir=work).count() == 0


def test_corrected_fees_are_announced_once_and_relayed(spark, data_root):
    data, work = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="correction-test-")
    waiting = commands.outbox_relay(spark, data, work_dir=work).count()
    stored = commands._t(spark, data).outbox_events
    count, last = stored.count(), stored.agg(F.max("sequence_id")).first()[0]
    added = commands.fee_correction_events(spark, data, work_dir=work).count()
    assert added == commands.stale_event_fees(spark, data).count() > 0
    assert commands.stale_event_fees(spark, data, work_dir=work).isEmpty()
    assert commands.fee_correction_events(spark, data, work_dir=work).isEmpty()
    outbox = commands._t(spark, data, work).outbox_events
    assert outbox.count() == count + added == outbox.select("event_id").distinct().count()
    new = outbox.filter(F.col("sequence_id") > last).select("sequence_id").collect()
    assert sorted(r[0] for r in new) == list(range(last + 1, last + 1 + added))
    assert commands.outbox_relay(spark, data, work_dir=work).count() == waiting + added
    assert commands.outbox_relay(spark, data, work_dir=work).count() == waiting + added


def test_equal_refund_legs_settle_the_oldest_event_first(spark):
    # p1: two equal refunds of 1,000 at 290 bps, each moving 29 cents of fee; p2 was never captured.
    outbox = spark.createDataFrame([
        event(1, "p1", "PAYMENT_CAPTURED", amountCents=10_000, feeBps=290, feeCents=290, merchantNetCents=9_710),
        event(2, "p1", "PAYMENT_REFUNDED", refundCents=1_000, totalRefundedCents=1_000, feeCents=261),
        event(3, "p1", "PAYMENT_REFUNDED", refundCents=1_000, totalRefundedCents=2_000, feeCents=232),
        event(4, "p2", "PAYMENT_REFUNDED", refundCents=5, totalRefundedCents=5, feeCents=0),
    ], TABLE_SCHEMAS["outbox_events"])
    ledger = spark.createDataFrame([
        leg("a", "p1", "CUSTOMER", -10_000), leg("b", "p1", "MERCHANT", 9_710), leg("c", "p1", "CUSTOMER", 1_000, "REFUND"),
        leg("c", "p1", "CUSTOMER", 1_000, "REFUND"), leg("d", "p1", "MERCHANT", -971, "REFUND"),
        leg("e", "p1", "MERCHANT", -971, "REFUND"), leg("f", "p1", "PLATFORM_FEE", -29, "REFUND"),
    ], TABLE_SCHEMAS["ledger_entries"])
    items = spark.createDataFrame([], TABLE_SCHEMAS["repair_items"])
    missing = balances.ledger_backfill(outbox, ledger, items).collect()
    assert sorted((r["sequence_id"], r["account"], r["amount_cents"]) for r in missing) == [
        (1, "PLATFORM_FEE", 290), (3, "CUSTOMER", 1_000), (3, "PLATFORM_FEE", -29)]


def test_statement_runs_over_utc_days(spark):
    later = DAY + dt.timedelta(hours=1)
    ledger = spark.createDataFrame([
        leg("a", "p1", "MERCHANT", 100), leg("a", "p1", "MERCHANT", 100), leg("b", "p1", "MERCHANT", -30, "REFUND", at=later),
        leg("c", "p1", "MERCHANT", 5, "REPAIR", "j", later), leg("d", "gone", "MERCHANT", 7),
        leg("e", "p1", "CUSTOMER", -100)], TABLE_SCHEMAS["ledger_entries"])
    payments = spark.createDataFrame([("p1", "m1")], "payment_id string, merchant_id string")
    rows = balances.merchant_statement(ledger, payments).collect()
    one, two = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [("m1", one, 100, 0, 0, 100), ("m1", two, 0, -30, 5, 75), (None, one, 7, 0, 0, 7)], key=repr)


def test_plans_differ_by_payment(spark):
    def item(job, pid, fee, partition=0, state="PENDING"):
        image = {"paymentId": pid, "feeCents": 100}
        return {"job_id": job, "payment_id": pid, "before_image": image, "after_image": image | {"feeCents": fee},
                "partition_id": partition, "state": state}

    items = spark.createDataFrame([
        item("new", "same", 40), item("old", "same", 40, state="APPLIED"), item("new", "moved", 40, 1), item("old", "moved", 40),
        item("new", "more", 10), item("old", "more", 40), item("new", "only", 90), item("old", "dropped", 80),
    ], "job_id string, payment_id string, before_image struct<paymentId string, feeCents long>, "
       "after_image struct<paymentId string, feeCents long>, partition_id int, state string")
    jobs = spark.createDataFrame([("new", "bad", False, DAY), ("old", "bad", True, DAY), ("older", "bad", True, DAY.replace(day=1, hour=1))],
                                 "job_id string, bad_config_version string, dry_run boolean, created_at timestamp")
    assert comparison.reviewed_job_id(jobs, "new") == "old"
    found = comparison.plan_diff(jobs, items, "new", "old").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        ("moved", "CHANGED", -60, -60), ("more", "CHANGED", -60, -90), ("only", "ADDED", None, -10),
        ("dropped", "REMOVED", -20, None)], key=repr)
    assert comparison.plan_diff(jobs, items, "new", "new").isEmpty()
    with pytest.raises(RepairRefused):
        comparison.plan_diff(jobs, items, "new", "unknown")


def test_latest_event_with_another_fee_is_stale(spark):
    outbox = spark.createDataFrame([
        event(1, "p1", "PAYMENT_CAPTURED", feeCents=79), event(2, "p1", "PAYMENT_REFUNDED", feeCents=29),
        event(3, "p2", "PAYMENT_CAPTURED", feeCents=79), event(4, "p3", "PAYMENT_AUTHORIZED")],
        TABLE_SCHEMAS["outbox_events"])
    payments = spark.createDataFrame([("p1", 29), ("p2", 29), ("p2", 29), ("p3", 0)], "payment_id string, fee_cents long")
    found = balances.stale_event_fees(outbox, payments).collect()
    assert [tuple(r) for r in found] == [("p2", "e3", 3, "cfg", 79, 29)]


def test_fee_watch_reads_both_time_formats_and_counts_redeliveries_once(spark):
    def record(offset, event_id, created):
        value = {"eventId": event_id, "aggregateId": "p", "eventType": "PAYMENT_CAPTURED", "sourceTxid": 1,
                 "codeVersion": "app", "configVersion": "cfg", "createdAt": created,
                 "payload": {"feeBps": 790, "amountCents": 1_000, "feeCents": 79}}
        return ("p", json.dumps(value), 0, offset)

    records = spark.createDataFrame([
        record(1, "a", "2026-05-20 10:59:00.123456+00"), record(2, "a", "2026-05-20T10:59:00.123456Z"),
        record(3, "b", "2026-05-20T10:00:00.000000Z"), record(4, "c", "yesterday"), ("p", None, 0, 5),
    ], "key string, value string, partition int, offset long")
    rows = fee_watch.hourly_fees(fee_watch.captures_of(records), 290).select(
        F.date_format("hour_start", "dd HH:mm"), "captures", "fee_cents", "excess_cents").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([("20 10:00", 2, 158, 100), (None, 1, 79, 50)], key=repr)
