"""When the charged fee rate shifted, found from the captures alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.operators.balances import payload_number
from ledgermend.session import ship_package

#: What a further stretch costs, in squared basis points summed over hours.
PENALTY = 1_000_000.0


def stretches(values: np.ndarray, penalty: float) -> list[int]:
    """Where to begin each stretch so that squared distances to the stretches' means, plus a penalty for each, are least.

    The best cut before each place is found from the best ones before it. A beginning that is worse than
    cutting here can never be best again and is dropped, so steady series take little time.
    """
    values = values - (values.mean() if len(values) else 0)
    sums, squares = np.concatenate([[0.0], np.cumsum(values)]), np.concatenate([[0.0], np.cumsum(values ** 2)])
    best, begun = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    best[0] = -penalty
    open_starts = np.array([0])
    for end in range(1, len(values) + 1):
        inside = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        costs = best[open_starts] + np.maximum(inside, 0)
        least = int(np.argmin(costs))
        best[end], begun[end] = costs[least] + penalty, open_starts[least]
        open_starts = np.append(open_starts[costs < best[end]], end)
    starts, end = [], len(values)
    while end:
        end = int(begun[end])
        starts.append(end)
    return starts[::-1]


def incident_onset(outbox: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Stretches of hours with a steady fee rate, and the configuration that most of their captures had.

    Captures are summed per hour on every task. Only the hourly rates, one row for each hour of the
    calendar, are put in order and cut in one place.
    """
    ship_package(outbox.sparkSession)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600)
    captures = outbox.filter(F.col("event_type") == "PAYMENT_CAPTURED").select(
        hour.alias("hour"), "config_version", payload_number("feeCents").alias("fee"), payload_number("amountCents").alias("amount")
    ).filter(F.col("fee").isNotNull() & (F.col("amount") > 0))
    hourly = captures.groupBy("hour", "config_version").agg(
        F.sum("fee").alias("fee"), F.sum("amount").alias("amount"), F.count("*").alias("captures"))
    rates = hourly.groupBy("hour").agg((10_000 * F.sum("fee") / F.sum("amount")).cast("double").alias("rate"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hours = pd.concat(list(batches), ignore_index=True).sort_values("hour")
        starts = np.zeros(len(hours), int)
        for start in stretches(hours["rate"].to_numpy(), penalty):
            starts[start:] = start
        yield hours.assign(start_hour=hours["hour"].to_numpy()[starts])

    begun = rates.coalesce(1).mapInPandas(cut, "hour timestamp, rate double, start_hour timestamp")
    shape = begun.groupBy("start_hour").agg(F.max("hour").alias("end_hour"), F.avg("rate").alias("rate_bps"))
    counts = hourly.join(begun.select("hour", "start_hour"), "hour").groupBy("start_hour", "config_version").agg(
        F.sum("captures").alias("captures"))
    most = counts.groupBy("start_hour").agg(F.sum("captures").alias("captures"), F.min_by(
        "config_version", F.struct(-F.col("captures"), F.col("config_version"))).alias("config_version"))
    return shape.join(most, "start_hour").select("start_hour", "end_hour", "rate_bps", "captures", "config_version")
