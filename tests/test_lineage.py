"""The change stream: envelopes, decoding, first-delivery merge and the ingest stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgermend import commands
from ledgermend.operators import lineage, outbox
from ledgermend.schemas import LINEAGE, OUTBOX

from comparing import rows_of

T0 = dt.datetime(2026, 5, 20, 10, 0, tzinfo=dt.timezone.utc)


def _outbox(spark, n=20):
    # Invented outbox events; payloads follow the captured-event shape.
    rows = [(i, f"00000000-0000-4000-8000-{i:012d}", f"pay-{i % 7}", "PAYMENT_CAPTURED", 500 + i, "app-2",
             "bad-fees-v2", json.dumps({"paymentId": f"pay-{i % 7}", "amountCents": 1000 + i, "feeBps": 790,
                                        "feeCents": 79, "merchantNetCents": 921 + i}),
             T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(minutes=1)) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, OUTBOX)


def _records(spark, outbox_events):
    """Each event delivered twice at different offsets, plus broken records (made up for the test)."""
    sent = outbox.outbox_publish(outbox_events).select("key", "sequence_id", "value")
    first = sent.select("key", "value", F.lit(0).alias("partition"), (F.col("sequence_id") * 2).alias("offset"))
    again = sent.select("key", F.regexp_replace("value", "T10:", " 10:").alias("value"), F.lit(1).alias("partition"),
                        (F.col("sequence_id") + 1000).alias("offset"))
    broken = spark.createDataFrame(
        [("k", None, 2, 1), ("k", '{"eventId": "x", "aggregateId": "y"', 2, 2),
         ("k", '{"eventId": "x2", "aggregateId": "y", "eventType": "PAYMENT_CAPTURED", "sourceTxid": 5, '
               '"codeVersion": "c", "payload": {"a": 1}}', 2, 3)],
        "key string, value string, partition int, offset long")
    return (first.unionByName(again).unionByName(broken)
            .withColumn("timestamp", F.lit(T0).cast("timestamp")).select("key", "value", "partition", "offset",
                                                                          "timestamp"))


def test_envelope_round_trip(spark):
    events = _outbox(spark)
    decoded = lineage.envelope_decode(_records(spark, events))
    valid = decoded.filter("valid")
    assert valid.count() == 40
    assert decoded.filter(~F.col("valid")).count() == 3
    assert decoded.filter(~F.col("valid") & F.col("event_id").isNotNull()).count() == 0
    one = valid.filter((F.col("partition") == 0) & (F.col("offset") == 2)).collect()[0]
    src = events.filter(F.col("sequence_id") == 1).collect()[0]
    assert (one["event_id"], one["record_id"], one["source_txid"], one["config_version"]) == \
        (src["event_id"], src["aggregate_id"], src["source_txid"], src["config_version"])
    assert json.loads(one["payload"]) == json.loads(src["payload"])


def test_twenty_events_twice_give_twenty_facts(spark):
    events = _outbox(spark)
    records = _records(spark, events)
    empty = spark.createDataFrame([], LINEAGE)
    merged = lineage.lineage_merge(records, empty)
    assert merged.count() == 20
    assert merged.filter(F.col("kafka_partition") != 0).count() == 0
    stored = empty.unionByName(merged)
    assert lineage.lineage_merge(records, stored).count() == 0
    assert lineage.lineage_backfill(events, stored).count() == 0
    assert lineage.lineage_gap_events(events, stored).count() == 0
    recon = lineage.lineage_reconciliation(events, stored).collect()[0]
    assert (recon["published_events"], recon["distinct_facts"], recon["attributed_facts"]) == (20, 20, 20)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_round_trips_every_stored_event(spark, data_root, folder):
    """Every envelope, decoded by DuckDB's own JSON reader, gives back the event's columns."""
    from comparing import duck

    path = f"{data_root}/{folder}"
    published = commands.outbox_publish(spark, path).toPandas()
    con = duck(path)
    con.register("published", published)
    mismatches = con.execute("""
        SELECT count(*) FROM outbox_events o JOIN published p ON p.sequence_id = o.sequence_id
        WHERE p.key IS DISTINCT FROM o.aggregate_id OR p.event_id IS DISTINCT FROM o.event_id
           OR json_extract(p.value, '$.sequenceId')::BIGINT IS DISTINCT FROM o.sequence_id
           OR json_extract_string(p.value, '$.eventId') IS DISTINCT FROM o.event_id
           OR json_extract_string(p.value, '$.aggregateId') IS DISTINCT FROM o.aggregate_id
           OR json_extract_string(p.value, '$.eventType') IS DISTINCT FROM o.event_type
           OR json_extract(p.value, '$.sourceTxid')::BIGINT IS DISTINCT FROM o.source_txid
           OR json_extract_string(p.value, '$.codeVersion') IS DISTINCT FROM o.code_version
           OR json_extract_string(p.value, '$.configVersion') IS DISTINCT FROM o.config_version
           OR json_type(p.value, '$.payload') <> 'OBJECT'
           OR json_extract_string(p.value, '$.createdAt')::TIMESTAMPTZ IS DISTINCT FROM o.created_at
    """).fetchone()[0]
    counts = con.execute("SELECT (SELECT count(*) FROM outbox_events), (SELECT count(*) FROM published), "
                         "(SELECT count(DISTINCT sequence_id) FROM published)").fetchone()
    assert counts[0] > 0 and counts[0] == counts[1] == counts[2]
    assert mismatches == 0
    # Payloads are equal as objects; key order inside them is not part of the envelope.
    pairs = con.execute("SELECT CAST(json_extract(p.value, '$.payload') AS VARCHAR), o.payload "
                        "FROM outbox_events o JOIN published p ON p.sequence_id = o.sequence_id").fetchall()
    assert all(json.loads(sent) == json.loads(stored) for sent, stored in pairs)


def test_export_supersedes_without_deleting(spark, data_root):
    """A second export becomes the current copy; the first stays where it was."""
    from ledgermend.sources import export
    out = f"{tempfile.mkdtemp(prefix='export-')}/review"
    first = commands.affected_discovery_export(spark, f"{data_root}/sf0.001", output_path=out)
    second = commands.affected_discovery_export(spark, f"{data_root}/sf0.001", output_path=out)
    copies = [c for c in os.listdir(out) if c.startswith(export.COPY_PREFIX)]
    assert len(copies) == 2
    latest = export.latest_copy(spark, out)
    assert latest.endswith(max(copies))
    assert rows_of(first) == rows_of(second) == rows_of(spark.read.parquet(latest))
    with open(f"{latest.removeprefix('file:')}/_metrics.json") as f:
        metrics = json.load(f)
    assert metrics["rows"] == second.count() > 0 and metrics["passed"]
    assert metrics["discovery_ms"] > 0 and metrics["write_ms"] > 0


def test_merge_reports_how_many_rows_it_inserted(spark, data_root, tmp_path):
    for call in range(2):
        added = commands.lineage_merge(spark, f"{data_root}/sf0.01", work_dir=str(tmp_path)).count()
        assert (added > 0) == (call == 0)
    reports = [json.loads(p.read_text())["inserted"] for p in (tmp_path / "lineage" / "merged").glob("*/_metrics.json")]
    assert sorted(reports)[0] == 0 and sorted(reports)[1] > 0
