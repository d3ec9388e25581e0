"""Fee arithmetic, repair partitions and repair keys on small rows built here."""

from __future__ import annotations

import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from ledgermend.functions.keys import repair_key, repair_partition, uuid_hash
from ledgermend.functions.pricing import checked_fee_due, fee_due


def _fee(spark, captured, refunded, bps):
    df = spark.createDataFrame([(captured, refunded, bps)], "c long, r long, b int")
    return df.select(fee_due(F.col("c"), F.col("r"), F.col("b")).alias("f")).collect()[0]["f"]


def test_fee_rounds_half_up(spark):
    assert _fee(spark, 500, 0, 290) == 15
    assert _fee(spark, 10_000, 0, 290) == 290
    # 0.5 cent rounds up: 50 * 100 / 10000 = 0.5
    assert _fee(spark, 50, 0, 100) == 1
    assert _fee(spark, 49, 0, 100) == 0


def test_fee_after_partial_and_full_refund(spark):
    assert _fee(spark, 10_000, 2_500, 290) == 218
    assert _fee(spark, 10_000, 10_000, 290) == 0


def test_fee_is_exact_beyond_64_bits(spark):
    # (4e18 * 10000) does not fit a long; the widened product does.
    assert _fee(spark, 4_000_000_000_000_000_000, 0, 10_000) == 4_000_000_000_000_000_000
    assert _fee(spark, 3_000_000_000_000_000_001, 1, 5_000) == 1_500_000_000_000_000_000


@pytest.mark.parametrize("captured,refunded,bps", [(100, 200, 290), (-5, 0, 290), (100, 0, 10_001), (100, 0, -1)])
def test_unpriceable_rows_fail_the_query(spark, captured, refunded, bps):
    df = spark.createDataFrame([("p", captured, refunded, bps)], "id string, c long, r long, b int")
    with pytest.raises(Exception, match="cannot price payment p"):
        df.select(checked_fee_due(F.col("c"), F.col("r"), F.col("b"), F.col("id"))).collect()


def _java_uuid_hash(text: str) -> int:
    value = uuid.UUID(text).int
    hilo = (value >> 64) ^ (value & (2 ** 64 - 1))
    h = ((hilo >> 32) ^ hilo) & 0xFFFFFFFF
    return h - 2 ** 32 if h >= 2 ** 31 else h


def test_partition_and_key_follow_the_uuid_hash(spark):
    ids = [str(uuid.UUID(int=(i * 0x9E3779B97F4A7C15F39CC0605CEDC834) % 2 ** 128)) for i in range(1, 200)]
    ids += ["00000000-0000-0000-0000-000000000000", "ffffffff-ffff-ffff-ffff-ffffffffffff",
            "80000000-0000-0000-0000-000000000000"]
    df = spark.createDataFrame([(i,) for i in ids], "payment_id string")
    got = df.select("payment_id", uuid_hash(F.col("payment_id")).alias("h"),
                    repair_partition(F.col("payment_id"), 32).alias("p"),
                    repair_key(F.lit("JOB-1"), F.col("payment_id")).alias("k")).collect()
    for row in got:
        h = _java_uuid_hash(row["payment_id"])
        assert row["h"] == h
        assert row["p"] == h % 32
        assert row["k"] == hashlib.sha256(f"job-1:{row['payment_id']}".encode()).hexdigest()
