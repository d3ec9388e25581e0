"""The transactional outbox: pending events, envelope encoding, publication stamps and replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.functions.envelope import encode_envelope

OUTBOX_COLUMNS = ("sequence_id", "event_id", "aggregate_id", "event_type", "source_txid", "code_version",
                  "config_version", "payload", "created_at", "published_at")


def oldest(events: DataFrame, limit: int | None) -> DataFrame:
    """Events in sequence order; with a limit only the lowest ``limit`` (a bounded top-k)."""
    ordered = events.orderBy("sequence_id")
    return ordered.limit(limit) if limit is not None else ordered


def outbox_pending(outbox: DataFrame, limit: int | None = None) -> DataFrame:
    """Events not yet published, oldest first, all columns unchanged."""
    return oldest(outbox.filter(F.col("published_at").isNull()), limit).select(*OUTBOX_COLUMNS)


OUTBOX_PENDING_SQL = "SELECT * FROM outbox_events WHERE published_at IS NULL ORDER BY sequence_id"


def outbox_publish(outbox: DataFrame) -> DataFrame:
    """Keyed change records: key is the payment id, value the JSON envelope."""
    return outbox.select(F.col("aggregate_id").alias("key"), "sequence_id", "event_id",
                         encode_envelope().alias("value"))


def outbox_mark_published(outbox: DataFrame, sent_ids: DataFrame | None = None,
                          sent_at: Column | None = None) -> DataFrame:
    """Stamp ``published_at`` on sent events; earlier stamps and unsent events stay as they are.

    ``sent_ids`` holds an ``event_id`` column (default: every unpublished event). A repeated
    id changes nothing more.
    """
    stamp = sent_at if sent_at is not None else F.current_timestamp()
    if sent_ids is None:
        sent = F.col("published_at").isNull()
        marked = outbox
    else:
        acks = sent_ids.select("event_id").distinct().withColumn("_sent", F.lit(True))
        marked = outbox.join(acks, "event_id", "left")
        sent = F.col("_sent").isNotNull()
    return marked.select("sequence_id", "event_id",
                         F.coalesce(F.col("published_at"), F.when(sent, stamp)).alias("published_at"))


def outbox_replay(outbox: DataFrame, limit: int | None = None) -> DataFrame:
    """Already published events encoded again with their original ids; no table changes."""
    return outbox_publish(oldest(outbox.filter(F.col("published_at").isNotNull()), limit))
