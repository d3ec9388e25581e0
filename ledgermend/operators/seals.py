"""Daily seals over the audit history, which show when stored rows were changed or removed later."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.schemas import AUDIT
from ledgermend.session import ship_package

SEALS = "day date, entries bigint, seal string"


class BrokenSeal(RuntimeError):
    """A sealed day of the audit history has changed since."""


def row_digest(columns: list[str]) -> Column:
    """A hash of a row that tells null from empty text and one column from another."""
    values = [F.unix_micros(c).alias(c) if c == "created_at" else F.col(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def daily_seals(audit: DataFrame) -> DataFrame:
    """Per UTC day the number of audit rows, and a seal over them and the seal of the day before.

    The row hashes of a day are added up in four parts on every task, so the order of the rows does
    not matter. Only the days themselves, one row each, are put in order and chained in one place.
    """
    ship_package(audit.sparkSession)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
    rows = audit.select(day.alias("day"), row_digest(AUDIT.fieldNames()).alias("digest"))
    parts = [F.sum(F.conv(F.substring("digest", 1 + 16 * i, 16), 16, 10).cast("decimal(38,0)")) for i in range(4)]
    days = rows.groupBy("day").agg(F.count("*").alias("entries"), F.concat_ws(":", *[p.cast("string") for p in parts]).alias("digest"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = ""
        for batch in batches:
            seals = []
            for row in batch.itertuples(index=False):
                before = hashlib.sha256(f"{before}|{row.day}|{row.entries}|{row.digest}".encode()).hexdigest()
                seals.append(before)
            yield batch[["day", "entries"]].assign(seal=seals)

    return days.coalesce(1).sortWithinPartitions("day").mapInPandas(chain, SEALS)


def first_broken_day(stored: DataFrame, seals: DataFrame):
    """The first sealed day whose seal is another one now or that has no rows left, or None.

    The last day of each stored ``run`` is left out, since rows may have been added to it.
    """
    ends = stored.groupBy("run").agg(F.max("day").alias("last"))
    closed = stored.join(ends, "run").filter(F.col("day") < F.col("last")).select("day", F.col("seal").alias("before"))
    return closed.join(seals, "day", "left").filter(~F.col("before").eqNullSafe(F.col("seal"))).agg(F.min("day")).first()[0]
