"""Lineage: decode change records, store each event once, and trace rows to what wrote them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.functions.envelope import parse_envelope, rejection_reason
from ledgermend.functions.scalars import side_by_side
from ledgermend.operators.checks import distinct_payments
from ledgermend.schemas import LINEAGE_COLUMNS

DISCOVERY_COLUMNS = ("payment_id", "amount_cents", "fee_bps", "fee_cents", "captured_cents", "refunded_cents",
                     "merchant_net_cents", "row_version", "code_version", "config_version")


def lineage_by_version(lineage: DataFrame, config_version: str, code_version: str | None = None) -> DataFrame:
    """Lineage rows written under a config version (and code version), exact text; repeats stay."""
    cond = F.col("config_version") == F.lit(config_version)
    if code_version is not None:
        cond = cond & (F.col("code_version") == F.lit(code_version))
    return lineage.filter(cond)


LINEAGE_BY_VERSION_SQL = "SELECT * FROM record_lineage WHERE config_version = 'bad-fees-v2'"


def implicated_ids(lineage: DataFrame, bad_config: str) -> DataFrame:
    """Ids of records with at least one lineage row under ``bad_config``, once each.

    The distinct is aggregated partially on every task, so a record holding a large share
    of lineage rows is one row per task before the shuffle; its shuffle is on the id, which
    a later join on ``payment_id`` reuses.
    """
    return lineage_by_version(lineage, bad_config).select(F.col("record_id").alias("payment_id")).distinct()


def discover_affected(payments: DataFrame, lineage: DataFrame, bad_config: str = "bad-fees-v2") -> DataFrame:
    """Current money fields of every payment lineage ties to ``bad_config``, with lineage versions.

    One row per (payment, lineage code version, lineage config version). There is no fee
    filter, so payments already repaired stay in. Versions come from lineage, never from the
    payment, because a refund overwrites the payment's versions.
    """
    # Both sides are de-duplicated before the join, each aggregating partially on every task:
    # repeated lineage rows of one payment and copied payment rows collapse before they are
    # shuffled, so a payment holding a large share of either table is no hot join task.
    hits = (lineage_by_version(lineage, bad_config)
            .select(F.col("record_id").alias("payment_id"), "code_version", "config_version")
            .dropDuplicates())
    current = distinct_payments(payments.select(*DISCOVERY_COLUMNS[:8]))
    return current.join(hits, "payment_id", "inner").select(*DISCOVERY_COLUMNS)


DISCOVER_AFFECTED_SQL = """
SELECT DISTINCT p.payment_id, p.amount_cents, p.fee_bps, p.fee_cents, p.captured_cents, p.refunded_cents,
       p.merchant_net_cents, p.row_version, l.code_version, l.config_version
FROM payments p JOIN record_lineage l ON l.record_id = p.payment_id
WHERE l.config_version = 'bad-fees-v2'
"""


def decode_records(records: DataFrame) -> DataFrame:
    """Every stream record with its decoded lineage columns, ``valid`` and a ``reason`` when not."""
    parsed = records.select("partition", "offset", "value", parse_envelope(F.col("value")).alias("e"))
    reason = rejection_reason(F.col("value"), F.col("e"))
    out = parsed.select("partition", "offset", reason.alias("reason"), "e")
    valid = F.col("reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(valid, c)

    return out.select(
        "partition", "offset", valid.alias("valid"),
        keep(F.col("e.eventId")).alias("event_id"),
        keep(F.col("e.aggregateId")).alias("record_id"),
        keep(F.col("e.eventType")).alias("event_type"),
        keep(F.col("e.sourceTxid")).alias("source_txid"),
        keep(F.col("e.codeVersion")).alias("code_version"),
        keep(F.col("e.configVersion")).alias("config_version"),
        keep(F.col("e.payload")).alias("payload"),
        "reason",
    )


def envelope_decode(records: DataFrame) -> DataFrame:
    """One row per record: stream position, ``valid`` and the lineage columns of valid ones."""
    return decode_records(records).drop("reason")


# Change records decoded in SQL: a value counts only when it is a JSON object holding every
# required field, none null; invalid records keep their position and null lineage columns.
_DECODED_SQL = """
WITH r AS (
  SELECT partition, "offset",
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM cdc_records),
d AS (
  SELECT partition, "offset", v,
         coalesce(json_extract_string(v, '$.eventId') IS NOT NULL
                  AND json_extract_string(v, '$.aggregateId') IS NOT NULL
                  AND json_extract_string(v, '$.eventType') IS NOT NULL
                  AND json_extract_string(v, '$.sourceTxid') IS NOT NULL
                  AND json_extract_string(v, '$.codeVersion') IS NOT NULL
                  AND json_extract_string(v, '$.configVersion') IS NOT NULL
                  AND coalesce(json_type(v, '$.payload'), 'NULL') <> 'NULL', false) AS valid
  FROM r),
decoded AS (
  SELECT partition, "offset", valid,
         CASE WHEN valid THEN json_extract_string(v, '$.eventId') END AS event_id,
         CASE WHEN valid THEN json_extract_string(v, '$.aggregateId') END AS record_id,
         CASE WHEN valid THEN json_extract_string(v, '$.eventType') END AS event_type,
         CASE WHEN valid THEN CAST(json_extract(v, '$.sourceTxid') AS BIGINT) END AS source_txid,
         CASE WHEN valid THEN json_extract_string(v, '$.codeVersion') END AS code_version,
         CASE WHEN valid THEN json_extract_string(v, '$.configVersion') END AS config_version,
         CASE WHEN valid THEN CAST(json_extract(v, '$.payload') AS VARCHAR) END AS payload
  FROM d)
"""

ENVELOPE_DECODE_SQL = _DECODED_SQL + "SELECT * FROM decoded"

# The merge in SQL, without the run-time observed_at column.
LINEAGE_MERGE_SQL = _DECODED_SQL + """,
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY partition, "offset") AS delivery
  FROM decoded WHERE valid)
SELECT event_id, record_id, event_type, source_txid, code_version, config_version, payload,
       partition AS kafka_partition, "offset" AS kafka_offset
FROM firsts f
WHERE delivery = 1 AND NOT EXISTS (SELECT 1 FROM record_lineage l WHERE l.event_id = f.event_id)
"""


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records that could not be decoded, with their position and the reason."""
    return decoded.filter(~F.col("valid")).select("partition", "offset", "reason")


def as_lineage(decoded: DataFrame, observed_at: Column) -> DataFrame:
    """Valid decoded records in the stored lineage layout."""
    return (decoded.filter(F.col("valid"))
            .select("event_id", "record_id", "event_type", "source_txid", "code_version", "config_version",
                    "payload", F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"), observed_at.alias("observed_at")))


def first_deliveries(candidates: DataFrame) -> DataFrame:
    """One row per event id: the delivery at the lowest (partition, offset).

    ``min_by`` aggregates partially on each task, so a redelivered event costs no extra shuffle.
    """
    fields = [c for c in LINEAGE_COLUMNS if c != "event_id"]
    first = candidates.groupBy("event_id").agg(
        F.min_by(F.struct(*fields), F.struct("kafka_partition", "kafka_offset")).alias("d"))
    return first.select("event_id", *[F.col(f"d.{c}").alias(c) for c in fields])


def new_events(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose event id is not stored yet; stored lineage is only read, never changed."""
    return candidates.join(stored.select("event_id"), "event_id", "left_anti")


def lineage_merge(records: DataFrame, lineage: DataFrame, observed_at: Column | None = None) -> DataFrame:
    """Lineage rows to append: decoded events not stored yet, first delivery winning."""
    observed = observed_at if observed_at is not None else F.current_timestamp()
    decoded = as_lineage(decode_records(records), observed)
    return new_events(first_deliveries(decoded), lineage).select(*LINEAGE_COLUMNS)


def lineage_backfill(outbox: DataFrame, lineage: DataFrame, observed_at: Column | None = None) -> DataFrame:
    """Lineage built straight from the outbox for events lineage does not hold yet."""
    observed = observed_at if observed_at is not None else F.current_timestamp()
    rows = outbox.select("event_id", F.col("aggregate_id").alias("record_id"), "event_type", "source_txid",
                         "code_version", "config_version", "payload", F.lit(0).alias("kafka_partition"),
                         F.col("sequence_id").alias("kafka_offset"), observed.alias("observed_at"))
    return new_events(rows, lineage).select(*LINEAGE_COLUMNS)


LINEAGE_BACKFILL_SQL = """
SELECT event_id, aggregate_id AS record_id, event_type, source_txid, code_version, config_version, payload,
       0 AS kafka_partition, sequence_id AS kafka_offset
FROM outbox_events o WHERE NOT EXISTS (SELECT 1 FROM record_lineage l WHERE l.event_id = o.event_id)
"""


def lineage_gap_events(outbox: DataFrame, lineage: DataFrame) -> DataFrame:
    """Published events that never reached lineage; a lost event can hide a corrupted payment."""
    return (outbox.filter(F.col("published_at").isNotNull())
            .join(lineage.select("event_id"), "event_id", "left_anti")
            .select("event_id", "sequence_id", "aggregate_id", "event_type", "config_version", "published_at"))


LINEAGE_GAP_EVENTS_SQL = """
SELECT event_id, sequence_id, aggregate_id, event_type, config_version, published_at
FROM outbox_events o
WHERE published_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM record_lineage l WHERE l.event_id = o.event_id)
"""


def lineage_reconciliation(outbox: DataFrame, lineage: DataFrame) -> DataFrame:
    """Published events against stored lineage: totals, distinct and fully attributed facts."""
    published = outbox.filter(F.col("published_at").isNotNull())
    expected = outbox.select("event_id", F.col("code_version").alias("o_code"),
                             F.col("config_version").alias("o_config"))
    attributed = (lineage.join(expected, "event_id")
                  .filter((F.col("code_version") == F.col("o_code")) & (F.col("config_version") == F.col("o_config"))
                          & (F.col("source_txid") > 0) & (F.col("kafka_offset") >= 0))
                  .agg(F.count_distinct("event_id").alias("attributed_facts")))
    missing = (published.select("event_id").join(lineage.select("event_id"), "event_id", "left_anti")
               .agg(F.count_distinct("event_id").alias("missing_events")))
    return side_by_side(published.agg(F.count(F.lit(1)).alias("published_events")),
                        lineage.agg(F.count(F.lit(1)).alias("lineage_rows"),
                                    F.count_distinct("event_id").alias("distinct_facts")),
                        attributed, missing)


LINEAGE_RECONCILIATION_SQL = """
SELECT (SELECT count(*) FROM outbox_events WHERE published_at IS NOT NULL) AS published_events,
       (SELECT count(*) FROM record_lineage) AS lineage_rows,
       (SELECT count(DISTINCT event_id) FROM record_lineage) AS distinct_facts,
       (SELECT count(DISTINCT l.event_id) FROM record_lineage l JOIN outbox_events o ON o.event_id = l.event_id
         WHERE l.code_version = o.code_version AND l.config_version = o.config_version
           AND l.source_txid > 0 AND l.kafka_offset >= 0) AS attributed_facts,
       (SELECT count(DISTINCT event_id) FROM outbox_events o WHERE published_at IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM record_lineage l WHERE l.event_id = o.event_id)) AS missing_events
"""


def config_version_impact(lineage: DataFrame, payments: DataFrame, target_bps: int = 290) -> DataFrame:
    """Per (code, config) version in lineage: events, payments touched, and those off target now."""
    per_record = (lineage.groupBy("code_version", "config_version", "record_id")
                  .agg(F.count(F.lit(1)).alias("events")))
    rates = distinct_payments(payments.select("payment_id", "fee_bps")).select(
        F.col("payment_id").alias("record_id"), F.lit(True).alias("is_payment"), "fee_bps")
    joined = per_record.join(rates, "record_id", "left")
    return joined.groupBy("code_version", "config_version").agg(
        F.sum("events").cast("long").alias("events"),
        F.count_if(F.col("is_payment").isNotNull()).alias("touched"),
        F.count_if(F.col("fee_bps") != F.lit(target_bps)).alias("off_target"))


CONFIG_VERSION_IMPACT_SQL = """
WITH r AS (SELECT code_version, config_version, record_id, count(*) AS events
           FROM record_lineage GROUP BY ALL),
     p AS (SELECT DISTINCT payment_id, fee_bps FROM payments)
SELECT code_version, config_version, CAST(sum(events) AS BIGINT) AS events,
       count(p.payment_id) AS touched, count(*) FILTER (WHERE p.fee_bps <> 290) AS off_target
FROM r LEFT JOIN p ON p.payment_id = r.record_id
GROUP BY code_version, config_version
"""
