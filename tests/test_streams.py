"""Streams over tables stored as folders of part files, and quantiles without shuffle reuse."""

from __future__ import annotations

import math

from comparing import rows_of
from pyspark.sql import functions as F

from ledgermend import commands
from ledgermend.operators import lifecycle, reports


def test_streams_read_folders_of_part_files(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("payment_commands", "outbox_events", "cdc_records", "record_lineage"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    assert rows_of(commands.payment_lifecycle_stream(spark, folder).select("payment_id", "fee_cents")) == \
        rows_of(commands.payment_lifecycle(spark, source).select("payment_id", "fee_cents"))
    pending = spark.read.parquet(f"{source}/outbox_events.parquet").where("published_at IS NULL").select("event_id")
    assert rows_of(commands.outbox_relay(spark, folder).select("event_id")) == rows_of(pending)
    stored = spark.read.parquet(f"{source}/record_lineage.parquet").select("event_id")
    added = commands.lineage_ingest_stream(spark, folder).select("event_id")
    assert added.count() > 0
    assert added.join(stored, "event_id", "left_semi").count() == 0


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    values = spark.range(20_000).select(F.lit("a").alias("phase"), ((F.col("id") * 7919) % 20_011 * 977).alias("nanos"))
    ordered = sorted(i * 7919 % 20_011 * 977 for i in range(20_000))
    expected = {p: ordered[math.ceil(p * len(ordered)) - 1] for p in (0.5, 0.95)}
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            found = reports.nearest_rank(values, "phase", "nanos", (0.5, 0.95)).collect()
            assert {r["quantile"]: r["nanos"] for r in found} == expected
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_refund_legs_start_from_the_fee_at_the_payments_own_rate():
    # A stored fee of 999 is wrong for this made-up payment: 290 bps of 10,000 are 290.
    payment = lifecycle.PaymentState(**{**dict.fromkeys(lifecycle.PaymentState.__dataclass_fields__), "fee_bps": 290,
                                        "captured_cents": 10_000, "refunded_cents": 0, "fee_cents": 999})
    assert lifecycle.fee_at_own_rate(payment) == 290
