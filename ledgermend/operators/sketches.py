"""Small daily summaries of merchants that answer questions about any period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.operators.balances import payload_number

#: Sizes of the sketches: about 0.6 percent standard error of counts, and ranks within 0.5 percent.
COUNT_BITS, RANK_SIZE = 14, 600


def daily_summaries(outbox: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per merchant and UTC day: a sketch of the payments with an event, and one of the captures' fees.

    Events of payments that are not stored stand under a null merchant. Sketches are filled on each task
    and merged, so a merchant with many events is no hot group.
    """
    merchants = payments.select("payment_id", "merchant_id").dropDuplicates(["payment_id"])
    fee = F.when(F.col("event_type") == "PAYMENT_CAPTURED", payload_number("feeCents"))
    events = outbox.select(F.col("aggregate_id").alias("payment_id"), fee.alias("fee"), F.date_from_unix_date(
        F.floor(F.unix_seconds("created_at") / 86_400).cast("int")).alias("day"))
    return events.join(merchants, "payment_id", "left").groupBy("merchant_id", "day").agg(
        F.hll_sketch_agg("payment_id", COUNT_BITS).alias("payments"), F.count("fee").alias("fees"),
        F.kll_sketch_agg_bigint("fee", RANK_SIZE).alias("fee_ranks"))


def period_answer(summaries: DataFrame, from_day: dt.date | None = None, to_day: dt.date | None = None) -> DataFrame:
    """Distinct payments and fee quantiles per merchant between two days, from the stored summaries alone."""
    day = F.col("day")
    if from_day is not None:
        summaries = summaries.filter(day >= F.lit(from_day))
    if to_day is not None:
        summaries = summaries.filter(day <= F.lit(to_day))
    merged = summaries.groupBy("merchant_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("payments")).alias("payments"), F.sum("fees").alias("fees"),
        F.kll_merge_agg_bigint("fee_ranks").alias("ranks"))

    def quantile(share: float):
        return F.when(F.col("fees") > 0, F.kll_sketch_get_quantile_bigint("ranks", F.lit(share)))

    return merged.select("merchant_id", "payments", quantile(0.5).alias("fee_p50_cents"), quantile(0.95).alias("fee_p95_cents"))
