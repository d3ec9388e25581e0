"""One-row results from scalar subqueries, so combining aggregates plans no join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_of(frame: DataFrame, column: str) -> Column:
    """The single value of ``column`` in the one-row ``frame``, as a scalar subquery.

    Spark runs the subquery once per query and reads its value back, so attaching it to
    every row of another frame needs no join, and a retried task sees the same value.
    """
    return frame.select(column).scalar()


def side_by_side(*aggregates: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row aggregates, in argument order.

    Each aggregate (an aggregate without grouping always gives exactly one row) becomes
    one scalar subquery returning its row as a struct; the subqueries run independently.
    The structs are selected before their fields are, so each subquery runs once rather
    than once per field.
    """
    packed = [frame.select(F.struct(*frame.columns).alias("_row")).scalar().alias(f"_r{i}")
              for i, frame in enumerate(aggregates)]
    fields = [F.col(f"_r{i}").getField(name).alias(name)
              for i, frame in enumerate(aggregates) for name in frame.columns]
    return aggregates[0].sparkSession.range(1).select(*packed).select(*fields)
