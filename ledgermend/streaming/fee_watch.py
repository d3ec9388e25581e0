"""Watch the change topic for captures charged at a wrong rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.functions.envelope import parse_envelope, rejection_reason
from ledgermend.functions.pricing import fee_due
from ledgermend.operators.balances import payload_number
from ledgermend.operators.lineage import _DECODED_SQL
from ledgermend.streaming.jobs import _batch_folder, committed_rows, table_stream

CAPTURES = ("event_id string, partition int, offset bigint, hour_start timestamp, code_version string, "
            "config_version string, fee_bps int, amount_cents bigint, fee_cents bigint")


def captures_of(records: DataFrame) -> DataFrame:
    """The capture in each valid change record that holds one, with the UTC hour it was created in."""
    parsed = records.select("partition", "offset", "value", parse_envelope(F.col("value")).alias("e")).filter(
        rejection_reason(F.col("value"), F.col("e")).isNull() & (F.col("e.eventType") == "PAYMENT_CAPTURED"))
    text = F.get_json_object("value", "$.createdAt")
    created = F.when(text.rlike(r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d"), text.try_cast("timestamp"))
    return parsed.withColumn("payload", F.col("e.payload")).select(
        F.col("e.eventId").alias("event_id"), "partition", "offset",
        F.timestamp_seconds(F.floor(F.unix_seconds(created) / 3600) * 3600).alias("hour_start"),
        F.col("e.codeVersion").alias("code_version"), F.col("e.configVersion").alias("config_version"),
        payload_number("feeBps").cast("int").alias("fee_bps"), payload_number("amountCents").alias("amount_cents"),
        payload_number("feeCents").alias("fee_cents"))


def hourly_fees(captures: DataFrame, target_bps: int) -> DataFrame:
    """Captures, amounts, fees and what was charged above the target rate, per hour, versions and rate.

    An event counts once, as its delivery at the lowest stream position has it, so the order
    of arrival does not matter.
    """
    fields = [c for c in captures.columns if c not in ("event_id", "partition", "offset")]
    once = captures.groupBy("event_id").agg(
        F.min_by(F.struct(*fields), F.struct("partition", "offset")).alias("c")).select("c.*")
    excess = F.col("fee_cents") - fee_due(F.col("amount_cents"), F.lit(0), F.lit(int(target_bps)))
    return once.withColumn("excess_cents", excess).groupBy(
        "hour_start", "code_version", "config_version", "fee_bps").agg(
        F.count(F.lit(1)).alias("captures"), *[F.sum(c).alias(c) for c in ("amount_cents", "fee_cents", "excess_cents")])


def fee_watch_stream(spark: SparkSession, source_dir: str, captures_dir: str, checkpoint_dir: str,
                     target_bps: int, files_per_trigger: int | None = None) -> DataFrame:
    """Take in the new change records and report all captures seen so far.

    Each micro-batch stores its captures in a folder of its own; repeated deliveries, and a
    batch that is run again after a stop, drop out when the report is made.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        captures_of(batch).write.mode("errorifexists").parquet(_batch_folder(captures_dir, batch_id))

    query = (table_stream(spark, source_dir, "cdc_records", files_per_trigger).writeStream.foreachBatch(keep)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return hourly_fees(committed_rows(spark, captures_dir, schema=CAPTURES), target_bps)


FEE_WATCH_SQL = _DECODED_SQL + """,
f AS (
  SELECT d.*, try_cast(json_extract_string(c.value, '$.createdAt') AS TIMESTAMPTZ) AS created,
         row_number() OVER (PARTITION BY event_id ORDER BY partition, "offset") AS delivery
  FROM decoded d JOIN cdc_records c USING (partition, "offset") WHERE valid),
n AS (
  SELECT make_timestamp(epoch_us(created) // 3600000000 * 3600000000) AS hour_start, code_version, config_version,
         CAST(payload->>'$.feeBps' AS INTEGER) AS fee_bps, CAST(payload->>'$.amountCents' AS BIGINT) AS amount,
         CAST(payload->>'$.feeCents' AS BIGINT) AS fee
  FROM f WHERE delivery = 1 AND event_type = 'PAYMENT_CAPTURED')
SELECT hour_start, code_version, config_version, fee_bps, count(*) AS captures,
       CAST(sum(amount) AS BIGINT) AS amount_cents, CAST(sum(fee) AS BIGINT) AS fee_cents,
       CAST(sum(fee - (amount * 290 + 5000) // 10000) AS BIGINT) AS excess_cents
FROM n GROUP BY hour_start, code_version, config_version, fee_bps
"""
