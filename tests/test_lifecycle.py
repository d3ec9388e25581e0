"""The payment lifecycle on a command log built here, and the stream against the batch replay."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time

from pyspark.sql import functions as F

from ledgermend.operators import checks, lifecycle
from ledgermend.schemas import COMMANDS_SCHEMA

from comparing import rows_of

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _cmd(seq, command, pid, merchant=None, amount=None, bps=None, config="fees-v3"):
    return (seq, command, pid, merchant, amount, bps, "app-1", config, 1000 + seq, T0 + dt.timedelta(seconds=seq))


# Invented command log: one payment through every rule, one direct capture, odd rows.
COMMANDS = [
    _cmd(1, "AUTHORIZE", "p1", "m1", 10_000),
    _cmd(2, "CAPTURE", "p1", bps=290),
    _cmd(3, "CAPTURE", "p1", bps=290),                  # second capture: refused
    _cmd(4, "REFUND", "p1", amount=2_500),
    _cmd(5, "REFUND", "p1", amount=99_999),             # over-refund: refused, uses up nothing
    _cmd(6, "REFUND", "p1", amount=7_500),              # smaller one after it passes, fully refunded
    _cmd(7, "DIRECT_CAPTURE", "p2", "m2", 5_000, 390),
    _cmd(7, "DIRECT_CAPTURE", "p2", "m2", 5_000, 390),  # exact repeat
    _cmd(8, "AUTHORIZE", "p2", "m2", 100),              # id exists: refused
    _cmd(9, "REFUND", "p3", amount=10),                 # unknown payment
    _cmd(10, "AUTHORIZE", "p4", "m1", -3),              # non-positive amount
    _cmd(11, "AUTHORIZE", "p5", None, 300),             # missing merchant
    _cmd(12, "DIRECT_CAPTURE", "p6", "m1", 700, 10_001),  # rate out of range
    _cmd(13, "REFUND", "p2", amount=1_000),
]


def _commands(spark):
    return spark.createDataFrame(COMMANDS, COMMANDS_SCHEMA)


def test_rules_fees_and_rejects(spark):
    life = lifecycle.payment_lifecycle(_commands(spark))
    pays = {r["payment_id"]: r for r in life.payments.collect()}
    assert set(pays) == {"p1", "p2"}
    p1 = pays["p1"]
    assert (p1["status"], p1["captured_cents"], p1["refunded_cents"], p1["fee_cents"], p1["row_version"]) == \
        ("REFUNDED", 10_000, 10_000, 0, 3)
    p2 = pays["p2"]
    assert (p2["status"], p2["fee_bps"], p2["fee_cents"], p2["merchant_net_cents"], p2["row_version"]) == \
        ("PARTIALLY_REFUNDED", 390, 156, 4_000 - 156, 1)
    rejected = {r["seq"] for r in life.rejects.collect()}
    assert rejected == {3, 5, 8, 9, 10, 11, 12}


def test_ledger_balances_and_events(spark):
    life = lifecycle.payment_lifecycle(_commands(spark))
    legs = life.ledger
    assert checks.unbalanced_ledgers(legs).count() == 0
    per_command = lifecycle.ledger_legs(life.transitions).groupBy("seq").agg(F.sum("amount_cents").alias("s"))
    assert {r["s"] for r in per_command.collect()} == {0}
    events = lifecycle.outbox_events_of(life.transitions).collect()
    kinds = sorted((r["seq"], r["event_type"]) for r in events)
    assert kinds == [(1, "PAYMENT_AUTHORIZED"), (2, "PAYMENT_CAPTURED"), (4, "PAYMENT_REFUNDED"),
                     (6, "PAYMENT_REFUNDED"), (7, "PAYMENT_CAPTURED"), (13, "PAYMENT_REFUNDED")]
    refund = [r for r in events if r["seq"] == 4][0]
    assert '"totalRefundedCents":2500' in refund["payload"]


def test_bulk_transforms_match_the_fold(spark):
    commands = _commands(spark)
    empty = spark.createDataFrame([], "payment_id string, merchant_id string, amount_cents bigint, fee_bps int, "
                                  "fee_cents bigint, merchant_net_cents bigint, status string, captured_cents bigint, "
                                  "refunded_cents bigint, code_version string, config_version string, "
                                  "row_version bigint, updated_at timestamp")
    authorized = lifecycle.authorize(commands, empty)
    # Against an empty table the later authorization of p2 creates it too: only stored ids refuse.
    assert sorted(r["payment_id"] for r in authorized.collect()) == ["p1", "p2"]
    assert lifecycle.capture_direct(commands, authorized).count() == 0
    captured = lifecycle.capture_authorized(commands, authorized.filter(F.col("payment_id") == "p1"))
    row = captured.collect()[0]
    assert (row["fee_cents"], row["merchant_net_cents"], row["row_version"]) == (290, 9_710, 1)
    direct = lifecycle.capture_direct(commands, empty)
    assert [r["payment_id"] for r in direct.collect()] == ["p2"]
    refunded = lifecycle.refund(commands, captured.unionByName(direct))
    fold = lifecycle.payment_lifecycle(commands).payments
    assert rows_of(refunded) == rows_of(fold)


def test_bulk_paths_post_the_folds_legs_and_events(spark):
    commands = _commands(spark)
    empty = spark.createDataFrame([], "payment_id string, merchant_id string, amount_cents bigint, fee_bps int, "
                                  "fee_cents bigint, merchant_net_cents bigint, status string, captured_cents bigint, "
                                  "refunded_cents bigint, code_version string, config_version string, "
                                  "row_version bigint, updated_at timestamp")
    p1 = lifecycle.authorize(commands, empty).filter(F.col("payment_id") == "p1")
    moves = (lifecycle.authorize_moves(commands, empty).filter(F.col("payment_id") == "p1")
             .unionByName(lifecycle.capture_authorized_moves(commands, p1))
             .unionByName(lifecycle.capture_direct_moves(commands, empty)))
    captured = lifecycle.final_of(lifecycle.capture_authorized_moves(commands, p1)).unionByName(
        lifecycle.capture_direct(commands, empty))
    moves = moves.unionByName(lifecycle.refund_transitions(commands, captured))
    fold = lifecycle.payment_lifecycle(commands).transitions
    assert rows_of(lifecycle.ledger_rows(lifecycle.ledger_legs(moves))) == \
        rows_of(lifecycle.ledger_rows(lifecycle.ledger_legs(fold)))
    assert rows_of(lifecycle.outbox_rows(lifecycle.outbox_events_of(moves))) == \
        rows_of(lifecycle.outbox_rows(lifecycle.outbox_events_of(fold)))


def test_fold_reproduces_stored_payments(spark, data_root):
    """Payments no repair touched equal the replay of the stored command log."""
    path = f"{data_root}/sf0.01"
    stored = spark.read.parquet(f"{path}/payments.parquet").dropDuplicates(["payment_id"])
    items = spark.read.parquet(f"{path}/repair_items.parquet").select("payment_id")
    untouched = stored.join(items, "payment_id", "left_anti").filter(F.col("status") == F.upper("status"))
    untouched = untouched.filter(F.col("merchant_net_cents") == F.col("captured_cents") - F.col("refunded_cents")
                                 - F.col("fee_cents"))
    replay = lifecycle.payment_lifecycle(spark.read.parquet(f"{path}/payment_commands.parquet")).payments
    cols = ["payment_id", "amount_cents", "fee_bps", "fee_cents", "status", "captured_cents", "refunded_cents"]
    both = untouched.select(*cols).join(replay.select(*cols), cols, "inner").count()
    assert untouched.count() > 0
    assert both / untouched.count() > 0.95


def _replay_in_python(rows):
    """A plain single-process replay of the rules, used as the brute-force check."""
    state, rejects = {}, {}
    last = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        pid, seq, cmd = r["payment_id"], r["seq"], r["command"]
        if last.get(pid) == seq:
            continue
        last[pid] = seq
        p = state.get(pid)
        amount, bps = r["amount_cents"], r["fee_bps"]
        ok = False
        if cmd in ("AUTHORIZE", "DIRECT_CAPTURE"):
            ok = (p is None and amount is not None and amount > 0 and r["merchant_id"] is not None
                  and (cmd == "AUTHORIZE" or (bps is not None and 0 <= bps <= 10_000)))
            if ok:
                captured = amount if cmd == "DIRECT_CAPTURE" else 0
                p = {"amount": amount, "bps": bps if cmd == "DIRECT_CAPTURE" else 0, "captured": captured,
                     "refunded": 0, "version": 0,
                     "status": "CAPTURED" if cmd == "DIRECT_CAPTURE" else "AUTHORIZED"}
        elif cmd == "CAPTURE":
            ok = p is not None and p["status"] == "AUTHORIZED" and bps is not None and 0 <= bps <= 10_000
            if ok:
                p = dict(p, captured=p["amount"], bps=bps, status="CAPTURED", version=p["version"] + 1)
        elif cmd == "REFUND":
            ok = p is not None and amount is not None and amount > 0 and p["refunded"] + amount <= p["captured"]
            if ok:
                refunded = p["refunded"] + amount
                p = dict(p, refunded=refunded, version=p["version"] + 1,
                         status="REFUNDED" if refunded == p["captured"] else "PARTIALLY_REFUNDED")
        if ok:
            p["fee"] = ((p["captured"] - p["refunded"]) * p["bps"] + 5000) // 10000
            state[pid] = p
        else:
            rejects[seq] = pid
    return state, rejects


def test_fold_equals_a_brute_force_replay(spark, data_root):
    for folder in ("sf0.01", "odd"):
        commands = spark.read.parquet(f"{data_root}/{folder}/payment_commands.parquet")
        rows = [r.asDict() for r in commands.collect()]
        by_payment = {}
        for r in rows:
            by_payment.setdefault(r["payment_id"], []).append(r)
        state, rejected = {}, {}
        for group in by_payment.values():
            s, rj = _replay_in_python(group)
            state.update(s)
            rejected.update(rj)
        life = lifecycle.payment_lifecycle(commands)
        got = {r["payment_id"]: r for r in life.payments.collect()}
        assert set(got) == set(state)
        for pid, p in state.items():
            g = got[pid]
            assert (g["status"], g["captured_cents"], g["refunded_cents"], g["fee_bps"], g["fee_cents"],
                    g["row_version"]) == (p["status"], p["captured"], p["refunded"], p["bps"], p["fee"], p["version"])
        assert {r["seq"]: r["payment_id"] for r in life.rejects.collect()} == rejected


def _random_commands(spark, rng, count=3000):
    """An invented log in which every rule applies, and about half of the payments ask back too much."""
    rows = []
    for seq in range(count):
        pid, kind = f"p{rng.randrange(count // 8)}", rng.choice(["AUTHORIZE", "CAPTURE", "DIRECT_CAPTURE", "REFUND", "REFUND", "REFUND", "VOID", None])
        amount = rng.choice([None, -5, 0, 10, 40, 100, 100, 100])
        rows.append(_cmd(seq, kind, pid, rng.choice(["m", "m", "m", None]), amount, rng.choice([None, 290, 5000, 10_001]), rng.choice("ab")))
    rows += rows[::50]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, COMMANDS_SCHEMA)


def test_windows_and_fold_give_equal_transitions(spark):
    rng = random.Random(4)
    commands = _random_commands(spark, rng)
    fold = lifecycle.fold_commands(commands)
    assert rows_of(lifecycle.replay(commands)) == rows_of(fold)

    payments = lifecycle.final_states(fold)
    more = _random_commands(spark, rng).filter("command = 'REFUND'")
    seed = payments.join(more.select("payment_id"), "payment_id", "left_semi")
    assert rows_of(lifecycle.refund_transitions(more, payments)) == rows_of(lifecycle.fold_commands(more, seed=seed))
