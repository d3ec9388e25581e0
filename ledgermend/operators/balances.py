"""What the ledger and the events say about money: merchant statements, stale fees, missing legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.functions.keys import natural_uuid
from ledgermend.functions.pricing import fee_due

LEG_KEY = ("payment_id", "account", "entry_kind", "amount_cents")


def payload_number(field: str) -> Column:
    """A whole-number field of an event's payload; null where it is missing or no number."""
    return F.get_json_object("payload", f"$.{field}").try_cast("long")


def merchant_statement(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Per merchant and UTC day: captures, refunds and corrections, and the balance after that day.

    Legs of payments that are not stored stand under a null merchant, so the closing balances
    cover the whole account. Legs are summed per payment and day before they meet their
    merchant, and again per merchant on each task, so the running balance walks over one row
    per day, however many payments a merchant has.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
    legs = ledger.filter(F.col("account") == "MERCHANT").select(
        "entry_id", "payment_id", "entry_kind", "amount_cents", day.alias("day")).dropDuplicates()

    def total(*kinds: str) -> Column:
        return F.sum(F.when(F.col("entry_kind").isin(*kinds), F.col("amount_cents")).otherwise(0))

    parts = {"captured_cents": total("CAPTURE"), "refunded_cents": total("REFUND"),
             "corrected_cents": total("REPAIR", "ROLLBACK"), "_moved": F.sum("amount_cents")}
    per_payment = legs.groupBy("payment_id", "day").agg(*[c.alias(name) for name, c in parts.items()])
    merchants = payments.select("payment_id", "merchant_id").dropDuplicates(["payment_id"])
    daily = per_payment.join(merchants, "payment_id", "left").groupBy("merchant_id", "day").agg(
        *[F.sum(name).alias(name) for name in parts])
    upto = Window.partitionBy("merchant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("merchant_id", "day", "captured_cents", "refunded_cents", "corrected_cents",
                        F.sum("_moved").over(upto).alias("closing_cents"))


MERCHANT_STATEMENT_SQL = """
WITH l AS (
  SELECT DISTINCT entry_id, payment_id, entry_kind, amount_cents,
         DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER) AS day
  FROM ledger_entries WHERE account = 'MERCHANT'),
d AS (
  SELECT merchant_id, day, sum(CASE WHEN entry_kind = 'CAPTURE' THEN amount_cents ELSE 0 END) AS captured,
         sum(CASE WHEN entry_kind = 'REFUND' THEN amount_cents ELSE 0 END) AS refunded,
         sum(CASE WHEN entry_kind IN ('REPAIR', 'ROLLBACK') THEN amount_cents ELSE 0 END) AS corrected,
         sum(amount_cents) AS moved
  FROM l LEFT JOIN (SELECT DISTINCT payment_id, merchant_id FROM payments) USING (payment_id)
  GROUP BY merchant_id, day)
SELECT merchant_id, CAST(day AS DATE) AS day, CAST(captured AS BIGINT) AS captured_cents,
       CAST(refunded AS BIGINT) AS refunded_cents, CAST(corrected AS BIGINT) AS corrected_cents,
       CAST(sum(moved) OVER (PARTITION BY merchant_id ORDER BY day) AS BIGINT) AS closing_cents
FROM d
"""


def _stale(outbox: DataFrame, payments: DataFrame, of_event: tuple[str, ...], of_payment: tuple[str, ...]) -> DataFrame:
    """Payments whose latest event states another fee than they have, with columns of both."""
    stated = outbox.withColumn("event_fee_cents", F.coalesce(payload_number("feeCents"), F.lit(0)))
    latest = stated.groupBy(F.col("aggregate_id").alias("payment_id")).agg(
        F.max_by(F.struct(*of_event, "event_fee_cents"), "sequence_id").alias("e")).select("payment_id", "e.*")
    current = payments.select("payment_id", *of_payment, "fee_cents").dropDuplicates()
    return latest.join(current, "payment_id").filter(F.col("event_fee_cents") != F.col("fee_cents"))


def stale_event_fees(outbox: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose latest event states another fee than they have now.

    A repair publishes no event, so consumers of the events keep the old fee of these payments.
    """
    return _stale(outbox, payments, ("event_id", "sequence_id", "config_version"), ()).select(
        "payment_id", "event_id", "sequence_id", "config_version", "event_fee_cents", "fee_cents")


STALE_EVENT_FEES_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY aggregate_id ORDER BY sequence_id DESC) AS newest FROM outbox_events),
f AS (
  SELECT aggregate_id AS payment_id, event_id, sequence_id, config_version,
         coalesce(CAST(json_extract(payload, '$.feeCents') AS BIGINT), 0) AS event_fee_cents
  FROM e WHERE newest = 1)
SELECT payment_id, event_id, sequence_id, config_version, event_fee_cents, fee_cents
FROM f JOIN (SELECT DISTINCT payment_id, fee_cents FROM payments) USING (payment_id)
WHERE event_fee_cents <> fee_cents
"""


FEE_CORRECTED = "PAYMENT_FEE_CORRECTED"


def fee_correction_events(outbox: DataFrame, payments: DataFrame) -> DataFrame:
    """One event for each payment whose latest event states a fee that is no longer true.

    The id comes from the event that it corrects, so a repeated run gives the same one, and a
    payment that is repaired again later gets another. The transaction is that of the corrected event.
    """
    stale = _stale(outbox, payments, ("event_id", "source_txid"),
                   ("code_version", "config_version", "fee_bps", "merchant_net_cents"))
    payload = F.to_json(F.struct(
        F.col("payment_id").alias("paymentId"), F.col("fee_bps").alias("feeBps"), F.col("fee_cents").alias("feeCents"),
        F.col("merchant_net_cents").alias("merchantNetCents")))
    return stale.select(
        natural_uuid(F.lit("fee-correction"), "event_id").alias("event_id"), F.col("payment_id").alias("aggregate_id"),
        F.lit(FEE_CORRECTED).alias("event_type"), "source_txid", "code_version", "config_version", "fee_bps", "fee_cents",
        "merchant_net_cents", payload.alias("payload"))


FEE_CORRECTION_EVENTS_SQL = f"""
WITH e AS (
  SELECT aggregate_id, max_by(coalesce(CAST(payload->>'$.feeCents' AS BIGINT), 0), sequence_id) AS stated
  FROM outbox_events GROUP BY aggregate_id)
SELECT DISTINCT aggregate_id, '{FEE_CORRECTED}' AS event_type, code_version, config_version, fee_bps, fee_cents,
       merchant_net_cents, CAST(json_object('paymentId', payment_id, 'feeBps', fee_bps, 'feeCents', fee_cents,
                                            'merchantNetCents', merchant_net_cents) AS VARCHAR) AS payload
FROM e JOIN payments ON payment_id = aggregate_id
WHERE stated <> fee_cents
"""

#: Groups in which new events are counted, so that no task numbers all of them.
NUMBERING_GROUPS = 1024


def numbered_events(events: DataFrame, last_sequence_id: int, created_at: Column) -> DataFrame:
    """New events in the outbox layout, unpublished, with numbers that follow ``last_sequence_id`` without gaps."""
    grouped = events.withColumn("group", F.pmod(F.xxhash64("event_id"), F.lit(NUMBERING_GROUPS)))
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("group").agg(F.count("event_id").alias("n"))
    starts = counts.select("group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("group").orderBy("event_id"))
    return grouped.withColumn("place", place).join(starts, "group").select(
        (F.lit(last_sequence_id).cast("long") + F.col("start") + F.col("place")).alias("sequence_id"), "event_id",
        "aggregate_id", "event_type", "source_txid", "code_version", "config_version", "payload",
        created_at.alias("created_at"), F.lit(None).cast("timestamp").alias("published_at"))


def owed_legs(outbox: DataFrame, items: DataFrame) -> DataFrame:
    """The three ledger legs that each capture and refund event owes.

    A refund moves the difference between the fees due before and after it, at the capture's
    rate or at that of the latest repair applied by then. Refunds without a capture owe nothing.
    """
    events = outbox.select("sequence_id", F.col("aggregate_id").alias("payment_id"), "event_type", "payload")
    captures = events.filter(F.col("event_type") == "PAYMENT_CAPTURED").select(
        "sequence_id", "payment_id", payload_number("amountCents").alias("captured"),
        payload_number("feeBps").alias("bps"), payload_number("feeCents").alias("fee"),
        payload_number("merchantNetCents").alias("net"))
    refunds = events.filter(F.col("event_type") == "PAYMENT_REFUNDED").select(
        "sequence_id", "payment_id", payload_number("refundCents").alias("refund"),
        payload_number("totalRefundedCents").alias("after"))
    priced = captures.groupBy("payment_id").agg(
        F.min_by(F.struct("captured", "bps"), "sequence_id").alias("c")).select("payment_id", "c.*")
    # One entry for each job that repaired the payment.
    repairs = items.filter((F.col("state") == "APPLIED") & (F.col("after_image.capturedCents") > 0)).groupBy(
        "payment_id").agg(F.collect_set(F.struct(
            "expected_row_version", F.col("after_image.refundedCents").alias("refunded"),
            F.col("after_image.feeBps").cast("long").alias("bps"))).alias("repairs"))
    before = F.col("after") - F.col("refund")
    repaired = F.array_max(F.filter("repairs", lambda r: r["refunded"] <= before))["bps"]
    moved = refunds.join(priced, "payment_id").join(repairs, "payment_id", "left").withColumn(
        "rate", F.coalesce(repaired, "bps")).withColumn(
        "due", fee_due(F.col("captured"), before, F.col("rate")) - fee_due(F.col("captured"), F.col("after"),
                                                                          F.col("rate")))

    def legs(rows: DataFrame, kind: str, **amounts: Column) -> DataFrame:
        return rows.select("sequence_id", "payment_id", F.lit(kind).alias("entry_kind"), F.inline(F.array(*[
            F.struct(F.lit(account).alias("account"), cents.alias("amount_cents"))
            for account, cents in amounts.items()])))

    due, refund = F.col("due"), F.col("refund")
    return legs(captures, "CAPTURE", CUSTOMER=-F.col("captured"), MERCHANT=F.col("net"),
                PLATFORM_FEE=F.col("fee")).unionByName(
        legs(moved, "REFUND", CUSTOMER=refund, MERCHANT=due - refund, PLATFORM_FEE=-due)).filter(
        F.col("amount_cents").isNotNull())


def ledger_backfill(outbox: DataFrame, ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Owed legs that no stored leg settles; a stored leg settles one equal owed leg, the oldest first.

    Equal legs are counted on both sides first. Only those with fewer stored than owed are put
    in order, so a payment with very many settled legs is never gathered.
    """
    owed = owed_legs(outbox, items)
    stored = ledger.filter(F.col("entry_kind").isin("CAPTURE", "REFUND")).select(
        "entry_id", *LEG_KEY).dropDuplicates().groupBy(*LEG_KEY).agg(F.count("entry_id").alias("settled"))
    short = owed.groupBy(*LEG_KEY).agg(F.count("sequence_id").alias("owed")).join(stored, [*LEG_KEY], "left").select(
        *LEG_KEY, "owed", F.coalesce("settled", F.lit(0)).alias("settled")).filter("owed > settled")
    oldest = Window.partitionBy(*LEG_KEY).orderBy("sequence_id")
    return owed.join(short, [*LEG_KEY]).withColumn("place", F.row_number().over(oldest)).filter(
        "place > settled").select("sequence_id", "account", "payment_id", "amount_cents", "entry_kind")


def backfilled_rows(legs: DataFrame, created_at: Column) -> DataFrame:
    """Missing legs in the ledger layout, with ids derived from the event and account."""
    return legs.select(natural_uuid(F.lit("backfill"), "sequence_id", "account").alias("entry_id"), "payment_id",
                       "account", "amount_cents", "entry_kind", F.lit(None).cast("string").alias("repair_job_id"),
                       created_at.alias("created_at"))


LEDGER_BACKFILL_SQL = """
WITH c AS (
  SELECT sequence_id, aggregate_id AS payment_id, CAST(payload->>'$.amountCents' AS BIGINT) AS captured,
         CAST(payload->>'$.feeBps' AS BIGINT) AS bps, CAST(payload->>'$.feeCents' AS BIGINT) AS fee,
         CAST(payload->>'$.merchantNetCents' AS BIGINT) AS net
  FROM outbox_events WHERE event_type = 'PAYMENT_CAPTURED'),
r AS (
  SELECT sequence_id, aggregate_id AS payment_id, CAST(payload->>'$.refundCents' AS BIGINT) AS refund,
         CAST(payload->>'$.totalRefundedCents' AS BIGINT) AS total
  FROM outbox_events WHERE event_type = 'PAYMENT_REFUNDED'),
q AS (
  SELECT r.*, c.captured, coalesce(
           (SELECT max_by(i.after_image.feeBps, i.expected_row_version) FROM repair_items i
            WHERE i.payment_id = r.payment_id AND i.state = 'APPLIED' AND i.after_image.capturedCents > 0
              AND i.after_image.refundedCents <= r.total - r.refund), c.bps) AS rate
  FROM r JOIN c ON c.payment_id = r.payment_id),
d AS (
  SELECT *, ((captured - total + refund) * rate + 5000) // 10000 - ((captured - total) * rate + 5000) // 10000 AS due
  FROM q),
owed AS (
  SELECT sequence_id, 'CUSTOMER' AS account, payment_id, -captured AS amount_cents, 'CAPTURE' AS entry_kind FROM c
  UNION ALL SELECT sequence_id, 'MERCHANT', payment_id, net, 'CAPTURE' FROM c
  UNION ALL SELECT sequence_id, 'PLATFORM_FEE', payment_id, fee, 'CAPTURE' FROM c
  UNION ALL SELECT sequence_id, 'CUSTOMER', payment_id, refund, 'REFUND' FROM d
  UNION ALL SELECT sequence_id, 'MERCHANT', payment_id, due - refund, 'REFUND' FROM d
  UNION ALL SELECT sequence_id, 'PLATFORM_FEE', payment_id, -due, 'REFUND' FROM d),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id, account, entry_kind, amount_cents ORDER BY sequence_id) AS n
  FROM owed),
stored AS (
  SELECT payment_id, account, entry_kind, amount_cents, count(DISTINCT entry_id) AS settled
  FROM ledger_entries GROUP BY ALL)
SELECT sequence_id, account, payment_id, CAST(amount_cents AS BIGINT) AS amount_cents, entry_kind
FROM placed LEFT JOIN stored USING (payment_id, account, entry_kind, amount_cents)
WHERE n > coalesce(settled, 0)
"""
