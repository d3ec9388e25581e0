"""Missing positions, configurations in force and bursts of refunds on small rows made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgermend.functions.carrying import last_known
from ledgermend.operators import timelines

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("block", [1, 7, 1_000_000])
def test_missing_runs_do_not_depend_on_the_blocks(spark, block):
    rng = random.Random(1)
    held = {part: sorted(rng.sample(range(10 ** part, 10 ** part + 120), 60)) for part in range(1, 4)}
    rows = [(part, x, at(x)) for part, own in held.items() for x in own + own[:5]]
    rng.shuffle(rows)
    found = timelines.missing_runs(spark.createDataFrame(rows, "part int, position long, at timestamp"), ["part"], "position",
                                   "at", block).select("part", "first_missing", "last_missing", F.unix_seconds("time_before"),
                                                       F.unix_seconds("time_after")).collect()
    zero = int(START.timestamp())
    assert sorted(map(tuple, found)) == sorted(
        (part, a + 1, b - 1, zero + a, zero + b) for part, own in held.items() for a, b in zip(own, own[1:]) if b > a + 1)


@pytest.mark.parametrize("itself", [True, False])
@pytest.mark.parametrize("seconds", [1, 10, 86_400])
def test_last_known_values_do_not_depend_on_the_ranges(spark, itself, seconds):
    rng = random.Random(2)
    # One key holds most rows; values are often missing.
    rows = [(rng.choice("aaaab"), at(rng.randrange(100)), i, rng.choice([None, None, i])) for i in range(300)]
    found = last_known(spark.createDataFrame(rows, "key string, at timestamp, seq int, value int"), ["key"], "at",
                       ["at", "seq"], {"value": "known"}, itself, seconds).collect()
    expected = {}
    for key in "ab":
        known = None
        for _, _, seq, value in sorted(r for r in rows if r[0] == key):
            now = known if value is None else value
            expected[seq] = now if itself else known
            known = now
    assert {r.seq: r.known for r in found} == expected and len(found) == len(rows)


EVENTS = ("sequence_id long, event_id string, aggregate_id string, event_type string, code_version string, "
          "config_version string, payload string, created_at timestamp")


def test_versions_of_the_latest_event_carry_over_days(spark):
    day = 86_400
    events = [(1, "e1", "p", "PAYMENT_CAPTURED", "c1", "f1", "{}", at(0)), (3, "e3", "p", "PAYMENT_REFUNDED", "c3", "f3", "{}", at(3 * day)),
              (2, "e2", "p", "PAYMENT_AUTHORIZED", "c2", "f2", "{}", at(3 * day)), (4, "e4", "p", "PAYMENT_CAPTURED", "c4", "f4", "{}", at(9 * day))]
    entries = [("l0", "p", at(-1.1)), ("l1", "p", at(-1)), ("l2", "p", at(2 * day)), ("l2", "p", at(2 * day)),
               ("l3", "p", at(5 * day)), ("l4", "q", at(5 * day)), ("l5", "p", at(20 * day))]
    ledger = spark.createDataFrame([(e, p, "MERCHANT", 5, t) for e, p, t in entries],
                                   "entry_id string, payment_id string, account string, amount_cents long, created_at timestamp")
    found = timelines.config_in_force(ledger, spark.createDataFrame(events, EVENTS)).collect()
    assert sorted((r.entry_id, r.code_version, r.config_version, r.fee_config_version) for r in found) == [
        ("l0", None, None, None), ("l1", "c1", "f1", "f1"), ("l2", "c1", "f1", "f1"), ("l3", "c3", "f3", "f1"),
        ("l4", None, None, None), ("l5", "c4", "f4", "f4")]


def test_refund_runs_last_over_days_and_end_at_a_pause(spark):
    hour = 3600
    times = [0, hour, 2 * hour - 1, *range(40 * hour, 90 * hour, hour - 1), 200 * hour]
    events = [(i, f"e{i}", f"p{i % 3}", "PAYMENT_REFUNDED", "c", "f", '{"refundCents": 2}' if i else "{}", at(t))
              for i, t in enumerate(times)]
    events.append((99, "e99", "unknown", "PAYMENT_REFUNDED", "c", "f", "{}", at(3 * hour)))
    payments = spark.createDataFrame([(f"p{i % 3}", "m") for i in range(4)], "payment_id string, merchant_id string")
    found = timelines.refund_bursts(spark.createDataFrame(events, EVENTS), payments).orderBy("first_at").collect()
    long = len(times) - 4
    assert [(r.refunds, r.payments, r.refunded_cents) for r in found] == [(2, 2, 4), (long, 3, 2 * long)]
