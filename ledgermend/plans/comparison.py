"""Compare the plan that was reviewed with the one about to be applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.operators.repair import RepairRefused


def reviewed_job_id(jobs: DataFrame, job_id: str) -> str:
    """The latest dry run for the same bad configuration as ``job_id``."""
    config = jobs.filter(F.col("job_id") == F.lit(job_id)).select("bad_config_version")
    latest = jobs.filter("dry_run").join(config, "bad_config_version", "left_semi").agg(
        F.max(F.struct("created_at", "job_id"))["job_id"]).first()[0]
    if latest is None:
        raise RepairRefused(f"no dry run was made for the configuration of job {job_id}")
    return latest


def plan_diff(jobs: DataFrame, items: DataFrame, job_id: str, reviewed: str) -> DataFrame:
    """Payments that only one of two plans has, or that they would change differently.

    Only the images and the partition count; states, attempts, workers and times do not.
    """
    wanted = {job_id, reviewed}
    known = {r[0] for r in jobs.filter(F.col("job_id").isin(*wanted)).select("job_id").distinct().collect()}
    if wanted - known:
        raise RepairRefused(f"unknown repair job {min(wanted - known)}")

    def plan(job: str, name: str) -> DataFrame:
        return items.filter(F.col("job_id") == F.lit(job)).select("payment_id", F.struct(
            "before_image", "after_image", "partition_id").alias(name)).dropDuplicates(["payment_id"])

    def delta(name: str) -> Column:
        return (F.col(f"{name}.after_image.feeCents") - F.col(f"{name}.before_image.feeCents")).alias(
            f"{name}_delta_cents")

    both = plan(job_id, "planned").join(plan(reviewed, "reviewed"), "payment_id", "full")
    change = F.when(F.col("reviewed").isNull(), "ADDED").when(F.col("planned").isNull(), "REMOVED").otherwise("CHANGED")
    return both.filter(~F.col("planned").eqNullSafe(F.col("reviewed"))).select(
        "payment_id", change.alias("change"), delta("reviewed"), delta("planned"))


PLAN_DIFF_SQL = """
WITH j AS (SELECT job_id, bad_config_version FROM repair_jobs WHERE status = 'RUNNING'),
v AS (SELECT max_by(job_id, created_at) AS job_id FROM repair_jobs
      WHERE dry_run AND bad_config_version = (SELECT bad_config_version FROM j)),
p AS (SELECT DISTINCT payment_id, before_image, after_image, partition_id FROM repair_items
      WHERE job_id = (SELECT job_id FROM j)),
r AS (SELECT DISTINCT payment_id, before_image, after_image, partition_id FROM repair_items
      WHERE job_id = (SELECT job_id FROM v))
SELECT coalesce(p.payment_id, r.payment_id) AS payment_id,
       CASE WHEN r.payment_id IS NULL THEN 'ADDED' WHEN p.payment_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       r.after_image.feeCents - r.before_image.feeCents AS reviewed_delta_cents,
       p.after_image.feeCents - p.before_image.feeCents AS planned_delta_cents
FROM p FULL JOIN r ON p.payment_id = r.payment_id
WHERE p.payment_id IS NULL OR r.payment_id IS NULL OR p.before_image IS DISTINCT FROM r.before_image
   OR p.after_image IS DISTINCT FROM r.after_image OR p.partition_id IS DISTINCT FROM r.partition_id
"""
