"""Behaviours that are easy to get wrong, each on a few rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgermend.operators import checks, lineage, repair, reports
from ledgermend.plans import planning
from ledgermend.plans import store as S
from ledgermend.schemas import ITEM_COLUMNS, LEDGER, LINEAGE, PAYMENTS

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _payment(pid, bps=790, fee=None, captured=10_000, refunded=0, status="CAPTURED", config="refund-cfg", version=1):
    fee = ((captured - refunded) * bps + 5000) // 10000 if fee is None else fee
    return (pid, "m1", 10_000, bps, fee, captured - refunded - fee, status, captured, refunded, "app-1", config,
            version, T0)


def _lineage(pid, config="bad-fees-v2", event=None, offset=0):
    return (event or f"e-{pid}-{offset}", pid, "PAYMENT_CAPTURED", 7, "app-1", config, "{}", 0, offset, T0)


def _leg(entry, pid, account, amount, kind="CAPTURE", job=None):
    return (entry, pid, account, amount, kind, job, T0)


def test_discovery_takes_versions_from_lineage_and_keeps_repaired_rows(spark):
    # p1 was refunded later under another config; p2 is already at the target rate.
    payments = spark.createDataFrame([_payment("p1"), _payment("p2", bps=290), _payment("p3")], PAYMENTS)
    stored = spark.createDataFrame([_lineage("p1"), _lineage("p1", offset=1), _lineage("p2"),
                                    _lineage("p3", config="Bad-Fees-V2")], LINEAGE)
    found = {r["payment_id"]: r for r in lineage.discover_affected(payments, stored, "bad-fees-v2").collect()}
    assert set(found) == {"p1", "p2"}
    assert found["p1"]["config_version"] == "bad-fees-v2"
    assert found["p2"]["fee_bps"] == 290


def test_preview_tests_only_the_rate(spark):
    rows = [_payment("auth", bps=0, captured=0, status="AUTHORIZED"),
            _payment("right-rate-wrong-fee", bps=290, fee=999),
            _payment("refunded", refunded=10_000, status="REFUNDED"),
            _payment("auth", bps=0, captured=0, status="AUTHORIZED")]
    payments = spark.createDataFrame(rows, PAYMENTS)
    stored = spark.createDataFrame([_lineage(r[0]) for r in rows], LINEAGE)
    preview = planning.plan_preview(payments, stored)
    assert sorted(r["payment_id"] for r in preview.collect()) == ["auth", "refunded"]


def test_null_repair_job_makes_repeated_refund_legs_legal(spark):
    ledger = spark.createDataFrame([
        _leg("a", "p1", "CUSTOMER", 100, "REFUND"), _leg("b", "p1", "CUSTOMER", 50, "REFUND"),
        _leg("c", "p1", "PLATFORM_FEE", 5, "REPAIR", "job-1"), _leg("d", "p1", "PLATFORM_FEE", 5, "REPAIR", "job-1"),
    ], LEDGER)
    empty = {name: spark.createDataFrame([], schema) for name, schema in (
        ("payments", PAYMENTS), ("outbox_events", "sequence_id long, event_id string"),
        ("record_lineage", LINEAGE), ("repair_items", "job_id string, payment_id string, repair_key string"))}
    found = checks.duplicate_keys({**empty, "ledger_entries": ledger}).collect()
    assert [(r["key_name"], r["key_value"]) for r in found] == [
        ("payment_id,account,entry_kind,repair_job_id", "p1:PLATFORM_FEE:REPAIR:job-1")]


def test_an_unbalanced_ledger_always_rolls_back(spark):
    payments = spark.createDataFrame([_payment("p1", version=3), _payment("p2", version=3)], PAYMENTS)
    ledger = spark.createDataFrame([
        _leg("1", "p1", "CUSTOMER", -10_000), _leg("2", "p1", "MERCHANT", 9_210), _leg("3", "p1", "PLATFORM_FEE", 790),
        _leg("4", "p2", "CUSTOMER", -10_000), _leg("5", "p2", "MERCHANT", 9_210),  # fee leg missing
    ], LEDGER)
    stored = spark.createDataFrame([_lineage("p1"), _lineage("p2")], LINEAGE)
    items = planning.plan_items(payments, stored, "bad-fees-v2", 290, 32, "job-1")
    evaluated = {r["payment_id"]: r for r in repair.evaluate_items(items, payments, ledger, "job-1").collect()}
    assert evaluated["p1"]["state"] == "APPLIED" and evaluated["p1"]["row_version"] == 4
    assert evaluated["p2"]["state"] == "ROLLED_BACK" and evaluated["p2"]["row_version"] == 5
    assert evaluated["p2"]["fee_cents"] == 790 and evaluated["p2"]["ledger_sum"] == -790


def test_a_second_job_over_the_same_plan_ends_in_conflicts(spark, data_root):
    store = S.RepairStore(spark, f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="twice-test-"))
    first = S.create_plan(store, "job-1", "bad-fees-v2", 290, 32)
    S.run_job(store, "job-1")
    copy = first.withColumn("job_id", F.lit("job-2")).withColumn(
        "repair_key", F.sha2(F.concat(F.lit("job-2:"), F.col("payment_id")), 256)).select(*ITEM_COLUMNS)
    S.persist_plan(store, copy, "job-2", "bad-fees-v2", 290)
    second = S.run_job(store, "job-2")
    assert second.counts["CONFLICT"] == first.count()
    assert second.counts["APPLIED"] == 0


def test_validate_command_fails_on_broken_invariants(spark, data_root):
    from ledgermend.__main__ import main

    assert main(["validate", f"{data_root}/sf0.001"]) == 1


def test_fee_formula_drift_finds_a_wrong_fee_at_the_right_rate(spark):
    # A copied row counts once; a refund above capture cannot be priced and is counted apart.
    rows = [_payment("ok", bps=290, config="v1"), _payment("wrong", bps=290, fee=999, config="v1"),
            _payment("wrong", bps=290, fee=999, config="v1"), _payment("half", bps=290, captured=50, config="v2"),
            _payment("unpriceable", bps=290, captured=100, refunded=200, fee=0, config="v2")]
    drift = {r["config_version"]: r.asDict() for r in
             reports.fee_formula_drift(spark.createDataFrame(rows, PAYMENTS)).collect()}
    assert drift["v1"] == {"config_version": "v1", "payments": 2, "unpriceable": 0, "fee_mismatches": 1,
                           "fee_gap_cents": 999 - 290}
    # 50 cents at 290 bps is 1.45 cents, due 1 after rounding half up; the stored fee is that.
    assert drift["v2"] == {"config_version": "v2", "payments": 2, "unpriceable": 1, "fee_mismatches": 0,
                           "fee_gap_cents": 0}


def test_ledger_account_totals_split_repair_legs_by_job(spark):
    legs = [_leg("c1", "p1", "CUSTOMER", -100), _leg("m1", "p1", "MERCHANT", 97), _leg("f1", "p1", "PLATFORM_FEE", 3),
            _leg("f1", "p1", "PLATFORM_FEE", 3), _leg("r1", "p1", "PLATFORM_FEE", -2, "REPAIR", "job-a"),
            _leg("r2", "p1", "MERCHANT", 2, "REPAIR", "job-a"), _leg("r3", "p2", "PLATFORM_FEE", -5, "REPAIR", "job-b")]
    totals = {(r["account"], r["entry_kind"], r["repair_job_id"]): (r["legs"], r["total_cents"]) for r in
              reports.ledger_account_totals(spark.createDataFrame(legs, LEDGER)).collect()}
    assert totals == {("CUSTOMER", "CAPTURE", None): (1, -100), ("MERCHANT", "CAPTURE", None): (1, 97),
                      ("PLATFORM_FEE", "CAPTURE", None): (1, 3), ("PLATFORM_FEE", "REPAIR", "job-a"): (1, -2),
                      ("MERCHANT", "REPAIR", "job-a"): (1, 2), ("PLATFORM_FEE", "REPAIR", "job-b"): (1, -5)}


def test_account_balances_catch_a_fee_on_the_wrong_account(spark):
    # Made-up ledgers: p1 captured and repaired correctly; p2 books its fee to the merchant,
    # which still sums to zero; p3 has no legs at all.
    payments = spark.createDataFrame([_payment("p1", bps=290, fee=290), _payment("p2", bps=290, fee=290),
                                      _payment("p3", bps=290, fee=290)], PAYMENTS)
    legs = [_leg("a1", "p1", "CUSTOMER", -10_000), _leg("a2", "p1", "MERCHANT", 9_210),
            _leg("a3", "p1", "PLATFORM_FEE", 790), _leg("a4", "p1", "PLATFORM_FEE", -500, "REPAIR", "job-a"),
            _leg("a5", "p1", "MERCHANT", 500, "REPAIR", "job-a"),
            _leg("b1", "p2", "CUSTOMER", -10_000), _leg("b2", "p2", "MERCHANT", 10_000)]
    ledger = spark.createDataFrame(legs, LEDGER)
    assert checks.unbalanced_ledgers(ledger).count() == 0
    found = {(r["payment_id"], r["account"]): (r["ledger_cents"], r["expected_cents"])
             for r in checks.account_balance_mismatches(payments, ledger).collect()}
    assert found == {("p2", "MERCHANT"): (10_000, 9_710), ("p2", "PLATFORM_FEE"): (0, 290),
                     ("p3", "CUSTOMER"): (0, -10_000), ("p3", "MERCHANT"): (0, 9_710),
                     ("p3", "PLATFORM_FEE"): (0, 290)}
