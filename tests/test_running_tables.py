"""Tables kept current by streams: the same result however the rows are spread over files and calls."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgermend import commands
from ledgermend.streaming import running


def in_pieces(frame, folder, name, count, first):
    """Write the rows as ``count`` files in an order of their own, each with a few rows of the file before."""
    piece = F.pmod(F.xxhash64(*frame.columns), F.lit(count))
    for i in range(count):
        rows = frame.filter((piece == i) | (piece == i - 1) & F.lit(name == "ledger_entries"))
        rows.coalesce(1).write.parquet(f"{folder}/{name}-{first + i:03d}.parquet")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="running-test-")


JOBS = {"balances": (commands.ledger_balances_incremental, ["ledger_entries"], running.LEDGER_BALANCES_SQL),
        "undelivered": (commands.undelivered_events_stream, ["outbox_events", "cdc_records"], running.UNDELIVERED_EVENTS_SQL),
        "authorizations": (commands.stale_authorizations_stream, ["outbox_events"], running.STALE_AUTHORIZATIONS_SQL)}


def test_a_batch_that_runs_again_counts_once(spark, folder):
    table = running.RunningTable(spark, folder, running.BALANCES, running.merged_balances)
    rows = spark.sql("SELECT 'p' AS payment_id, 'a' AS account, 5L AS balance_cents, 1L AS entries, "
                     "TIMESTAMP '2026-05-01' AS last_entry_at")
    assert table.current().count() == 0
    for batch_id in (0, 1, 1, 2):
        table.add(rows, batch_id)
    assert [(r.balance_cents, r.entries) for r in table.current().collect()] == [(15, 3)]
    assert [(r.balance_cents, r.entries) for r in table.current(before=2).collect()] == [(10, 2)]
