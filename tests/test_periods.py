"""Rate shifts, merchant summaries and table comparison against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import duck

from ledgermend import commands
from ledgermend.operators import onset, sketches
from ledgermend.plans import snapshots
from ledgermend.schemas import TABLE_SCHEMAS


def cost(values, starts, penalty):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)


def test_stretches_cost_least():
    rng = np.random.default_rng(3)
    for penalty in (0.5, 5, 500):
        for _ in range(20):
            values = np.round(rng.normal(rng.choice([0, 4, 9], 10), 1), 1)
            plain = min(cost(values, [0, *cuts], penalty) for n in range(10) for cuts in combinations(range(1, 10), n))
            assert cost(values, onset.stretches(values, penalty), penalty) == pytest.approx(plain)
    assert onset.stretches(np.full(50_000, 290.0), 1e6) == [0] and onset.stretches(np.empty(0), 1.0) == []


def test_onset_names_the_configuration_of_most_captures(spark):
    def event(i, hour, bps, config, kind="PAYMENT_CAPTURED", amount=10_000):
        return (i, f"e{i}", "p", kind, "c", config, f'{{"feeCents": {bps * amount // 10_000}, "amountCents": {amount}}}',
                dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour, minutes=i % 60))

    rows = [event(i, i // 3, 290 if i < 30 else 5000, "b" if i % 3 else "a") for i in range(60)]
    rows += [event(60 + i, 15, 5000, "a") for i in range(10)] + [event(90, 3, 9000, "x", "PAYMENT_REFUNDED"), event(91, 40, 0, "x", amount=0)]
    outbox = spark.createDataFrame(rows, "sequence_id long, event_id string, aggregate_id string, event_type string, "
                                         "code_version string, config_version string, payload string, created_at timestamp")
    found = onset.incident_onset(outbox.repartition(4)).orderBy("start_hour").collect()
    assert [(r.start_hour.hour, r.end_hour.hour, r.rate_bps, r.captures, r.config_version) for r in found] == [
        (0, 9, 290.0, 30, "b"), (10, 19, 5000.0, 40, "a")]  # 20 captures under each
    assert onset.incident_onset(outbox.limit(0)).count() == 0


@pytest.mark.parametrize("days", [(None, None), (dt.date(2026, 5, 3), dt.date(2026, 5, 20)), (dt.date(2026, 6, 1), None)])
def test_period_answers_keep_their_bounds(spark, data_root, days, merchant_days):
    found = {r.merchant_id: r for r in commands.merchant_period_sketches(
        spark, "no tables are read again", *days, work_dir=merchant_days).collect()}
    first, last = days[0] or dt.date(2000, 1, 1), days[1] or dt.date(2100, 1, 1)
    exact = duck(f"{data_root}/sf0.1").execute("""
        SELECT merchant_id, count(DISTINCT aggregate_id),
               list_sort(list(CAST(payload->>'$.feeCents' AS BIGINT)) FILTER (
                   event_type = 'PAYMENT_CAPTURED' AND payload->>'$.feeCents' IS NOT NULL))
        FROM outbox_events LEFT JOIN (SELECT DISTINCT payment_id, merchant_id FROM payments) ON payment_id = aggregate_id
        WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN ? AND ? GROUP BY merchant_id""", [first, last]).fetchall()
    assert len(exact) == len(found) > 100
    for merchant, payments, fees in exact:
        row = found[merchant]
        assert abs(row.payments - payments) <= math.ceil(0.05 * payments)
        for share, value in ((0.5, row.fee_p50_cents), (0.95, row.fee_p95_cents)):
            if fees:
                low, high = (fees[min(max(math.ceil(p * len(fees)), 1), len(fees)) - 1] for p in (share - 0.02, share + 0.02))
                assert low <= value <= high
            else:
                assert value is None


@pytest.fixture(scope="module")
def merchant_days(spark, data_root):
    work = tempfile.mkdtemp(prefix="periods-test-")
    commands.merchant_period_sketches(spark, f"{data_root}/sf0.1", work_dir=work)
    return work


def test_sketches_of_an_empty_table(spark):
    empty = [spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in ("outbox_events", "payments")]
    assert sketches.period_answer(sketches.daily_summaries(*empty)).count() == 0


@pytest.mark.parametrize("leaves", [1, 5000, None])
def test_differences_of_two_copies(spark, data_root, leaves):
    stored = spark.read.parquet(f"{data_root}/sf0.001/payments.parquet")
    ids = [r.payment_id for r in stored.select("payment_id").distinct().orderBy("payment_id").limit(5).collect()]
    one = F.col("payment_id") == ids[1]
    changed = (stored.filter(F.col("payment_id") != ids[0])
               .withColumn("fee_bps", F.when(one, F.col("fee_bps") + 1).otherwise(F.col("fee_bps")))
               .withColumn("code_version", F.when(one, None).otherwise(F.col("code_version")))
               .withColumn("updated_at", F.current_timestamp()))
    changed = changed.unionByName(changed.filter(F.col("payment_id") == ids[2]))
    changed = changed.unionByName(changed.filter(F.col("payment_id") == ids[3]).withColumn("payment_id", F.lit("new")))
    found = snapshots.snapshot_differences(stored, changed.repartition(7), leaves).collect()
    assert {tuple(r) for r in found} == {(ids[0], "REMOVED", None), (ids[1], "CHANGED", "code_version,fee_bps"), ("new", "ADDED", None)}
    swapped = snapshots.snapshot_differences(changed, stored, leaves).collect()
    assert {(r.payment_id, r.change) for r in swapped} == {(ids[0], "ADDED"), (ids[1], "CHANGED"), ("new", "REMOVED")}
    assert snapshots.snapshot_differences(stored, stored.repartition(3), leaves).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_run_changes_its_own_payments_only(spark, data_root, folder):
    data, work = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="differences-test-")
    found = commands.snapshot_differences(spark, data, work_dir=work)
    written = commands.repair_run(spark, data).filter(F.col("state").isin("APPLIED", "ROLLED_BACK"))
    ids = sorted(r.payment_id for r in written.collect())
    assert sorted(r.payment_id for r in found.collect()) == ids and ids
    assert {r.change for r in found.collect()} == {"CHANGED"}
