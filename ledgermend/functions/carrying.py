"""The last known value at every row of a timeline, without one task for a key that holds many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of the time ranges that a key's rows are split into.
RANGE_SECONDS = 86_400


def last_known(rows: DataFrame, keys: list[str], at: str, order: list[str], values: dict[str, str],
               itself: bool = True, range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """Add for each row the last value that is not null among the rows of its keys up to it.

    ``values`` maps a column to the name of the added one. Rows are put in ``order``, which begins
    with their time ``at``; without ``itself`` only the rows before count. Each time range of a key is a
    group of its own, and what earlier ranges end with is carried over to it, so a key with a large
    share of the rows is spread over many tasks. The range stays in the column ``_range``.
    """
    ranged = rows.withColumn("_range", F.floor(F.unix_seconds(at) / range_seconds))
    group = [*keys, "_range"]
    upto = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    inside = ranged.withColumns({added: F.last(c, ignorenulls=True).over(upto) for c, added in values.items()})
    ends = ranged.groupBy(*group).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_end_{added}") for c, added in values.items()])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*group, *[F.last(f"_end_{added}", ignorenulls=True).over(before).alias(f"_carried_{added}")
                                    for added in values.values()])
    return inside.join(carried, group).select(
        *ranged.columns, *[F.coalesce(added, f"_carried_{added}").alias(added) for added in values.values()])
