"""Which payments differ between two copies of the table, comparing only the parts that do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.schemas import PAYMENT_COLUMNS

#: Rows below a leaf of the hash tree, about, and leaves below a branch.
LEAF_ROWS, BRANCH_LEAVES = 1_000, 1_000
#: The time of the last write says nothing about what a payment is.
COMPARED = tuple(c for c in PAYMENT_COLUMNS if c not in ("payment_id", "updated_at"))


def leaf_digests(rows: DataFrame, leaves: int) -> DataFrame:
    """The sum of the row hashes in each leaf; it does not depend on the rows' order or files."""
    # A hash skips nulls, so which columns are null is hashed as well.
    row = F.xxhash64("payment_id", *COMPARED, *[F.isnull(c) for c in COMPARED])
    return rows.groupBy(F.pmod(F.xxhash64("payment_id"), F.lit(leaves)).alias("leaf")).agg(
        F.sum(row.cast("decimal(38,0)")).alias("digest"))


def differing(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """The keys whose digests are not the same on both sides."""
    return first.join(second.withColumnRenamed("digest", "other"), key, "full").filter(
        ~F.col("digest").eqNullSafe(F.col("other"))).select(key)


def differing_leaves(first: DataFrame, second: DataFrame) -> DataFrame:
    """Leaves that differ, looked for only below branches that do."""
    branch = F.floor(F.col("leaf") / BRANCH_LEAVES)

    def branches(leaves: DataFrame) -> DataFrame:
        return leaves.groupBy(branch.alias("branch")).agg(F.sum("digest").alias("digest"))

    changed = differing(branches(first), branches(second), "branch")

    def below(leaves: DataFrame) -> DataFrame:
        return leaves.withColumn("branch", branch).join(changed, "branch", "left_semi").select("leaf", "digest")

    return differing(below(first), below(second), "leaf")


def snapshot_differences(first: DataFrame, second: DataFrame, leaves: int | None = None) -> DataFrame:
    """Payments that only one copy has or whose columns differ, apart from the time of the last write.

    Both copies are summed into the leaves of a hash tree on each task. Only the rows of leaves that
    differ are then joined, so two nearly equal copies of any size move few rows.
    """
    if leaves is None:
        leaves = max(1, first.count() // LEAF_ROWS)
    changed = differing_leaves(leaf_digests(first, leaves), leaf_digests(second, leaves))
    leaf = F.pmod(F.xxhash64("payment_id"), F.lit(leaves))

    def rows(copy: DataFrame, name: str) -> DataFrame:
        return copy.select("payment_id", F.struct(*COMPARED).alias(name), leaf.alias("leaf")).join(
            changed, "leaf", "left_semi").drop("leaf").dropDuplicates(["payment_id"])

    both = rows(first, "a").join(rows(second, "b"), "payment_id", "full")
    names = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in sorted(COMPARED)]))
    change = F.when(F.col("a").isNull(), "ADDED").when(F.col("b").isNull(), "REMOVED").otherwise("CHANGED")
    return both.select("payment_id", change.alias("change"), names.alias("names")).filter(
        (F.col("change") != "CHANGED") | (F.size("names") > 0)).select(
        "payment_id", "change", F.when(F.col("change") == "CHANGED", F.array_join("names", ",")).alias("differing"))
