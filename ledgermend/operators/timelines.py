"""What the order of events tells: missing positions, configurations in force, bursts of refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.functions.carrying import last_known
from ledgermend.operators.balances import payload_number

#: Positions that are looked at together when runs of missing ones are searched.
BLOCK_POSITIONS = 10_000


def missing_runs(rows: DataFrame, keys: list[str], position: str, at: str,
                 block_positions: int = BLOCK_POSITIONS) -> DataFrame:
    """Unbroken runs of missing whole numbers per ``keys``, with the times of the rows around them.

    A topic has few partitions, so each is cut into blocks of positions. Every block finds the runs
    inside itself, and the ends of the blocks, one row each, show the runs between them.
    """
    blocks = rows.select(*keys, F.struct(F.col(position).alias("position"), F.col(at).alias("at")).alias("row"),
                         F.floor(F.col(position) / block_positions).alias("block"))
    inside = blocks.select(*keys, F.col("row").alias("before"), F.lead("row").over(
        Window.partitionBy(*keys, "block").orderBy("row.position")).alias("after"))
    ends = blocks.groupBy(*keys, "block").agg(F.min("row").alias("first"), F.max("row").alias("before"))
    between = ends.select(*keys, "before", F.lead("first").over(Window.partitionBy(*keys).orderBy("block")).alias("after"))
    return inside.unionByName(between).filter(F.col("after.position") - F.col("before.position") > 1).select(
        *keys, (F.col("before.position") + 1).alias("first_missing"), (F.col("after.position") - 1).alias("last_missing"),
        F.col("before.at").alias("time_before"), F.col("after.at").alias("time_after"))


def change_topic_gaps(records: DataFrame, outbox: DataFrame) -> DataFrame:
    """Stretches of offsets missing from the topic's partitions and of sequence numbers missing from the outbox."""
    rows = records.select(F.lit("cdc_records").alias("source"), "partition", F.col("offset").alias("position"),
                          F.col("timestamp").alias("at")).unionByName(
        outbox.select(F.lit("outbox_events").alias("source"), F.lit(None).cast("int").alias("partition"),
                      F.col("sequence_id").alias("position"), F.col("created_at").alias("at")))
    return missing_runs(rows, ["source", "partition"], "position", "at")


CHANGE_TOPIC_GAPS_SQL = """
WITH p AS (
  SELECT DISTINCT 'cdc_records' AS source, partition, "offset" AS position, timestamp AS moment FROM cdc_records
  UNION ALL SELECT 'outbox_events', NULL, sequence_id, created_at FROM outbox_events),
n AS (SELECT *, lead(position) OVER w AS next, lead(moment) OVER w AS next_moment
      FROM p WINDOW w AS (PARTITION BY source, partition ORDER BY position))
SELECT source, partition, position + 1 AS first_missing, next - 1 AS last_missing, moment AS time_before, next_moment AS time_after
FROM n WHERE next > position + 1
"""


def config_in_force(ledger: DataFrame, outbox: DataFrame) -> DataFrame:
    """Each ledger entry with the versions of its payment's latest event, and of the latest capture.

    The entry and the event of one transaction are written in no fixed order, so events of up to a
    second later count. Entries without an event before them have null versions.
    """
    events = outbox.select(
        F.col("aggregate_id").alias("payment_id"), F.col("created_at").alias("at"), F.lit(0).alias("kind"), "sequence_id",
        F.struct("code_version", "config_version").alias("versions"),
        F.when(F.col("event_type") == "PAYMENT_CAPTURED", F.col("config_version")).alias("captured_under"))
    entries = ledger.select("payment_id", (F.col("created_at") + F.expr("INTERVAL 1 SECOND")).alias("at"),
                            F.lit(1).alias("kind"), "entry_id", "account", "amount_cents")
    known = last_known(events.unionByName(entries, allowMissingColumns=True), ["payment_id"], "at", ["at", "kind", "sequence_id"],
                       {"versions": "in_force", "captured_under": "fee_config_version"})
    return known.filter(F.col("kind") == 1).dropDuplicates(["payment_id", "_range", "entry_id"]).select(
        "entry_id", "payment_id", "account", "amount_cents", "in_force.code_version", "in_force.config_version",
        "fee_config_version")


CONFIG_IN_FORCE_SQL = """
WITH l AS (SELECT DISTINCT * FROM ledger_entries),
e AS (
  SELECT l.entry_id, o.code_version, o.config_version,
         row_number() OVER (PARTITION BY l.entry_id ORDER BY o.created_at DESC, o.sequence_id DESC) AS newest
  FROM l JOIN outbox_events o ON o.aggregate_id = l.payment_id AND o.created_at <= l.created_at + INTERVAL 1 SECOND),
c AS (
  SELECT l.entry_id, o.config_version,
         row_number() OVER (PARTITION BY l.entry_id ORDER BY o.created_at DESC, o.sequence_id DESC) AS newest
  FROM l JOIN outbox_events o ON o.aggregate_id = l.payment_id AND o.created_at <= l.created_at + INTERVAL 1 SECOND
  WHERE o.event_type = 'PAYMENT_CAPTURED')
SELECT l.entry_id, l.payment_id, l.account, l.amount_cents, e.code_version, e.config_version,
       c.config_version AS fee_config_version
FROM l LEFT JOIN e ON e.entry_id = l.entry_id AND e.newest = 1 LEFT JOIN c ON c.entry_id = l.entry_id AND c.newest = 1
"""


def refund_bursts(outbox: DataFrame, payments: DataFrame, pause_seconds: float = 3600) -> DataFrame:
    """Runs of at least two refunds of one merchant with less than a pause between them."""
    merchants = payments.select("payment_id", "merchant_id").dropDuplicates(["payment_id"])
    refunds = outbox.filter(F.col("event_type") == "PAYMENT_REFUNDED").select(
        F.col("aggregate_id").alias("payment_id"), F.col("created_at").alias("at"), "sequence_id",
        F.coalesce(payload_number("refundCents"), F.lit(0)).alias("cents")).join(merchants, "payment_id")
    order = (["merchant_id"], "at", ["at", "sequence_id"])
    after = last_known(refunds, *order, {"at": "previous"}, itself=False).drop("_range")
    paused = F.unix_micros("at") - F.unix_micros("previous") >= int(pause_seconds * 1_000_000)
    runs = last_known(after.withColumn("start", F.when(F.col("previous").isNull() | paused, F.col("at"))), *order,
                      {"start": "first_at"})
    return runs.groupBy("merchant_id", "first_at").agg(
        F.max("at").alias("last_at"), F.count("*").alias("refunds"), F.countDistinct("payment_id").alias("payments"),
        F.sum("cents").alias("refunded_cents")).filter(F.col("refunds") > 1)


REFUND_BURSTS_SQL = """
WITH r AS (
  SELECT merchant_id, payment_id, created_at AS moment, sequence_id,
         coalesce(TRY_CAST(payload->>'$.refundCents' AS BIGINT), 0) AS cents
  FROM outbox_events o JOIN (SELECT DISTINCT payment_id, merchant_id FROM payments) p ON p.payment_id = o.aggregate_id
  WHERE event_type = 'PAYMENT_REFUNDED'),
s AS (SELECT *, coalesce(moment - lag(moment) OVER w >= INTERVAL 1 HOUR, true) AS starts
      FROM r WINDOW w AS (PARTITION BY merchant_id ORDER BY moment, sequence_id)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY merchant_id ORDER BY moment, sequence_id) AS run FROM s)
SELECT merchant_id, min(moment) AS first_at, max(moment) AS last_at, count(*) AS refunds, count(DISTINCT payment_id) AS payments,
       CAST(sum(cents) AS BIGINT) AS refunded_cents
FROM n GROUP BY merchant_id, run HAVING count(*) > 1
"""
