"""Tables that streams keep current from new rows only, and jobs on top of them.

Every micro-batch adds one folder with its own small aggregate. Readers merge them, and every few
batches one folder takes over all before it, so neither the work of a batch nor the number of folders
grows with the history. A batch that runs again after a stop starts from what came before it and
gets a folder of its own, of which readers take one; so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.functions.envelope import parse_envelope, rejection_reason
from ledgermend.functions.scalars import scalar_of
from ledgermend.operators.balances import payload_number
from ledgermend.operators.lineage import _DECODED_SQL
from ledgermend.sources.tables import committed_children
from ledgermend.streaming.jobs import _batch_folder, table_stream

#: Batches whose folders are merged into one.
MERGED_BATCHES = 16


def batch_parts(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """One finished folder of each micro-batch under ``root``, up to but not including ``before``."""
    parts: dict[int, str] = {}
    for path in committed_children(spark, root):
        batch_id = int(path.rstrip("/").rsplit("batch=", 1)[1].split("-")[0])
        if before is None or batch_id < before:
            parts.setdefault(batch_id, path)
    return parts


class RunningTable:
    """A table under ``root`` whose rows ``merge`` puts together, in any order and any grouping."""

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge

    def rows(self, before: int | None = None) -> DataFrame:
        """The stored rows of all batches before one, not merged yet."""
        merged = batch_parts(self.spark, f"{self.root}/merged", before)
        last = max(merged, default=-1)
        paths = [merged[last]] if merged else []
        paths += [p for i, p in batch_parts(self.spark, f"{self.root}/added", before).items() if i > last]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a micro-batch."""
        self.merge(rows).write.mode("errorifexists").parquet(_batch_folder(f"{self.root}/added", batch_id))
        if batch_id % MERGED_BATCHES == MERGED_BATCHES - 1:
            self.current(batch_id + 1).write.mode("errorifexists").parquet(_batch_folder(f"{self.root}/merged", batch_id))

    def current(self, before: int | None = None) -> DataFrame:
        return self.merge(self.rows(before))


def run_to_end(stream: DataFrame, take_in: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True).start().awaitTermination()


# Balances.

BALANCES = "payment_id string, account string, balance_cents bigint, entries bigint, last_entry_at timestamp"
TAKEN = "entry_id string, payment_id string, account string, amount_cents bigint, created_at timestamp, day date"


def merged_balances(parts: DataFrame) -> DataFrame:
    return parts.groupBy("payment_id", "account").agg(
        F.sum("balance_cents").alias("balance_cents"), F.sum("entries").alias("entries"),
        F.max("last_entry_at").alias("last_entry_at"))


def ledger_balances(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Take in the ledger entries added since the last call and return all balances.

    An entry may be copied into a later file. Copies are equal in all columns, so the entries taken
    in are kept by day, and a batch looks only at the days that its own entries are from.
    """
    balances = RunningTable(spark, f"{state_dir}/balances", BALANCES, merged_balances)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
        entries = batch.select(*[c.split()[0] for c in TAKEN.split(", ")[:-1]], day.alias("day")).dropDuplicates(["entry_id"])
        earlier = list(batch_parts(spark, f"{state_dir}/entries", batch_id).values())
        if earlier:
            days = [r.day for r in entries.select("day").distinct().collect()]
            known = spark.read.schema(TAKEN).option("basePath", f"{state_dir}/entries").parquet(*earlier).filter(F.col("day").isin(days)).select("entry_id")
            entries = entries.join(known, "entry_id", "left_anti")
        folder = _batch_folder(f"{state_dir}/entries", batch_id)
        entries.write.mode("errorifexists").partitionBy("day").parquet(folder)
        balances.add(spark.read.schema(TAKEN).parquet(folder).select(
            "payment_id", "account", F.col("amount_cents").alias("balance_cents"), F.lit(1).cast("bigint").alias("entries"),
            F.col("created_at").alias("last_entry_at")), batch_id)

    run_to_end(table_stream(spark, source_dir, "ledger_entries", files_per_trigger), take_in, checkpoint_dir)
    return balances.current()


LEDGER_BALANCES_SQL = """
SELECT payment_id, account, CAST(sum(amount_cents) AS BIGINT) AS balance_cents, count(*) AS entries,
       max(created_at) AS last_entry_at
FROM (SELECT DISTINCT * FROM ledger_entries) GROUP BY payment_id, account
"""


# What was due and did not come in time.

EVENT = ("sequence_id bigint, event_id string, aggregate_id string, event_type string, amount_cents bigint, "
         "created_at timestamp")
ANSWERS = "key string, first_at timestamp"
SPAN = "earliest timestamp, latest timestamp"


class Deadlines:
    """Events that wait for an answer, the first answer to each key, and the time span seen so far.

    All three are kept whole, since an answer may arrive long before or after what it answers. No
    watermark is used: it would drop late rows, and the result would depend on the order of arrival.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.waiting = RunningTable(spark, f"{state_dir}/waiting", EVENT, lambda rows: rows)
        self.answers = RunningTable(spark, f"{state_dir}/answers", ANSWERS, lambda rows: rows.groupBy("key").agg(
            F.min("first_at").alias("first_at")))
        self.span = RunningTable(spark, f"{state_dir}/span", SPAN, lambda rows: rows.agg(
            F.min("earliest").alias("earliest"), F.max("latest").alias("latest")))

    def add_span(self, times: DataFrame, at: str, batch_id: int) -> None:
        self.span.add(times.select(F.col(at).alias("earliest"), F.col(at).alias("latest")), batch_id)

    def overdue(self, key: str, seconds: float) -> DataFrame:
        """Events without an answer within the time, where that time was over before the span's end.

        ``first_at`` is a later answer, if there is one, and ``earliest`` the span's beginning.
        """
        span = self.span.current()
        due = F.timestamp_micros(F.unix_micros("created_at") + int(seconds * 1_000_000))
        judged = self.waiting.current().withColumn("due", due).filter(F.col("due") < scalar_of(span, "latest"))
        answered = judged.join(self.answers.current(), judged[key] == F.col("key"), "left")
        return answered.filter(F.col("first_at").isNull() | (F.col("first_at") > F.col("due"))).withColumn(
            "earliest", scalar_of(span, "earliest"))


def waiting_events(events: DataFrame) -> DataFrame:
    return events.select("sequence_id", "event_id", "aggregate_id", "event_type",
                         payload_number("amountCents").alias("amount_cents"), "created_at")


def undelivered_events(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, max_delay_seconds: float,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Take in new events and change records; report events that no valid record delivered in time.

    Events from before the topic's earliest record, and those whose time is not over at its latest one,
    can't be judged.
    """
    state = Deadlines(spark, state_dir)

    def deliveries(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("timestamp", "value", parse_envelope(F.col("value")).alias("e"))
        valid = parsed.filter(rejection_reason(F.col("value"), F.col("e")).isNull())
        state.answers.add(valid.select(F.col("e.eventId").alias("key"), F.col("timestamp").alias("first_at")), batch_id)
        state.add_span(batch, "timestamp", batch_id)

    run_to_end(table_stream(spark, source_dir, "outbox_events", files_per_trigger),
               lambda batch, batch_id: state.waiting.add(waiting_events(batch), batch_id), f"{checkpoint_dir}/events")
    run_to_end(table_stream(spark, source_dir, "cdc_records", files_per_trigger), deliveries, f"{checkpoint_dir}/records")
    return state.overdue("event_id", max_delay_seconds).filter(F.col("created_at") >= F.col("earliest")).select(
        "sequence_id", "event_id", "aggregate_id", "event_type", "created_at", F.col("first_at").alias("delivered_at"))


UNDELIVERED_EVENTS_SQL = _DECODED_SQL + """,
f AS (SELECT event_id, min(timestamp) AS delivered_at FROM decoded JOIN cdc_records USING (partition, "offset")
      WHERE valid GROUP BY event_id),
t AS (SELECT min(timestamp) AS earliest, max(timestamp) AS latest FROM cdc_records)
SELECT o.sequence_id, o.event_id, o.aggregate_id, o.event_type, o.created_at, f.delivered_at
FROM outbox_events o LEFT JOIN f USING (event_id)
WHERE (f.delivered_at IS NULL OR f.delivered_at > o.created_at + INTERVAL 1 HOUR)
  AND o.created_at >= (SELECT earliest FROM t) AND o.created_at + INTERVAL 1 HOUR < (SELECT latest FROM t)
"""


def stale_authorizations(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, max_age_seconds: float,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Take in new events; report authorizations whose payment was not captured in time."""
    state = Deadlines(spark, state_dir)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        kind = F.col("event_type")
        state.waiting.add(waiting_events(batch.filter(kind == "PAYMENT_AUTHORIZED")), batch_id)
        state.answers.add(batch.filter(kind == "PAYMENT_CAPTURED").select(
            F.col("aggregate_id").alias("key"), F.col("created_at").alias("first_at")), batch_id)
        state.add_span(batch, "created_at", batch_id)

    run_to_end(table_stream(spark, source_dir, "outbox_events", files_per_trigger), take_in, checkpoint_dir)
    return state.overdue("aggregate_id", max_age_seconds).select(
        "sequence_id", F.col("aggregate_id").alias("payment_id"), "amount_cents", F.col("created_at").alias("authorized_at"))


STALE_AUTHORIZATIONS_SQL = """
WITH c AS (SELECT aggregate_id, min(created_at) AS first_at FROM outbox_events
           WHERE event_type = 'PAYMENT_CAPTURED' GROUP BY aggregate_id)
SELECT a.sequence_id, a.aggregate_id AS payment_id, TRY_CAST(a.payload->>'$.amountCents' AS BIGINT) AS amount_cents,
       a.created_at AS authorized_at
FROM outbox_events a LEFT JOIN c USING (aggregate_id)
WHERE a.event_type = 'PAYMENT_AUTHORIZED' AND (c.first_at IS NULL OR c.first_at > a.created_at + INTERVAL 7 DAY)
  AND a.created_at + INTERVAL 7 DAY < (SELECT max(created_at) FROM outbox_events)
"""
