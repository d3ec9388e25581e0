"""Plan building: reprice implicated payments and give each item its partition and key.

A plan is never collected: it is an items DataFrame in the stored item layout (images as
structs) plus a one-row header. Its fingerprint is an order-free sum of per-item SHA-256
digests, so it is computed with partial aggregation and does not depend on row order or
physical partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.functions.images import flatten_image, image_of
from ledgermend.functions.keys import repair_key, repair_partition
from ledgermend.functions.pricing import checked_fee_due
from ledgermend.operators.checks import distinct_payments
from ledgermend.operators.lineage import implicated_ids
from ledgermend.schemas import IMAGE_VALUE_FIELDS, ITEM_COLUMNS

PLAN_COLUMNS = ("job_id", "payment_id", "repair_key", "partition_id", "expected_row_version")


def with_target_fee(payments: DataFrame, target_bps: int) -> DataFrame:
    """Adds the after-image money fields at ``target_bps``; unpriceable rows fail the query."""
    fee = checked_fee_due(F.col("captured_cents"), F.col("refunded_cents"), F.lit(target_bps), F.col("payment_id"))
    return (payments.withColumn("_after_fee", fee)
            .withColumn("_after_net", F.col("captured_cents") - F.col("refunded_cents") - F.col("_after_fee")))


def after_image(target_bps: int) -> Column:
    return (image_of().withField("feeBps", F.lit(target_bps).cast("int"))
            .withField("feeCents", F.col("_after_fee"))
            .withField("merchantNetCents", F.col("_after_net")))


def imaged(payments: DataFrame, target_bps: int) -> DataFrame:
    """Payment rows with ``before_image`` and ``after_image`` structs at the target rate."""
    priced = with_target_fee(payments, target_bps)
    return priced.select("payment_id", "row_version", image_of().alias("before_image"),
                         after_image(target_bps).alias("after_image"))


def reprice(payments: DataFrame, target_bps: int = 290) -> DataFrame:
    """Before and after columns for every payment at ``target_bps``; all else is copied."""
    rows = imaged(distinct_payments(payments), target_bps)
    return rows.select("payment_id", *flatten_image("before_image", "before"), *flatten_image("after_image", "after"))


def plan_item_keys(payments: DataFrame, job_id: str, partitions: int = 32) -> DataFrame:
    """Each payment's repair partition and its repair key for ``job_id``."""
    ids = payments.select(F.lower(F.col("payment_id")).alias("payment_id")).distinct()
    return ids.select("payment_id", repair_partition(F.col("payment_id"), partitions).alias("partition_id"),
                      repair_key(F.lit(job_id), F.col("payment_id")).alias("repair_key"))


def implicated_drift(payments: DataFrame, lineage: DataFrame, bad_config: str, target_bps: int) -> DataFrame:
    """Payments with lineage under ``bad_config`` whose rate is not the target, once each.

    Only the rate is tested, so authorized and fully refunded rows count and a wrong fee at
    the right rate is missed. The rate filter runs before the semi-join and the de-duplication
    reuses the semi-join's partitioning on ``payment_id``.
    """
    drift = payments.filter(F.col("fee_bps") != F.lit(target_bps))
    return drift.join(implicated_ids(lineage, bad_config), "payment_id", "left_semi").dropDuplicates(["payment_id"])


def plan_items(payments: DataFrame, lineage: DataFrame, bad_config: str, target_bps: int, partitions: int,
               job_id: str | None) -> DataFrame:
    """Plan items in the stored item layout: ``PENDING``, no attempts, images as structs."""
    rows = imaged(implicated_drift(payments, lineage, bad_config, target_bps), target_bps)
    job = F.lit(job_id).cast("string")
    return rows.select(
        job.alias("job_id"), "payment_id",
        (repair_key(job, F.col("payment_id")) if job_id else F.lit(None).cast("string")).alias("repair_key"),
        repair_partition(F.col("payment_id"), partitions).alias("partition_id"),
        F.col("row_version").alias("expected_row_version"), "before_image", "after_image",
        F.lit("PENDING").alias("state"), F.lit(0).alias("attempt_count"),
        F.lit(None).cast("string").alias("worker_id"), F.lit(None).cast("timestamp").alias("claimed_at"),
        F.lit(None).cast("timestamp").alias("completed_at"), F.lit(None).cast("string").alias("error"),
    ).select(*ITEM_COLUMNS)


def flat_items(items: DataFrame) -> DataFrame:
    """Items with their images spread into before_/after_ columns."""
    return items.select(*PLAN_COLUMNS, *flatten_image("before_image", "before"),
                        *flatten_image("after_image", "after"), "state", "attempt_count")


def plan_preview(payments: DataFrame, lineage: DataFrame, bad_config: str = "bad-fees-v2", target_bps: int = 290,
                 partitions: int = 32) -> DataFrame:
    """The corrections a repair would make, with the fee delta; writes nothing."""
    items = plan_items(payments, lineage, bad_config, target_bps, partitions, None)
    return items.select("payment_id", "partition_id", *flatten_image("before_image", "before"),
                        *flatten_image("after_image", "after"),
                        (F.col("after_image.feeCents") - F.col("before_image.feeCents")).alias("delta_fee_cents"))


def _flat_image_sql(prefix: str) -> str:
    return ", ".join(f"{prefix}_{col}" for _, col, _ in IMAGE_VALUE_FIELDS)


PLAN_PREVIEW_SQL = f"""
WITH p AS (
  SELECT DISTINCT * FROM payments
  WHERE fee_bps <> 290
    AND payment_id IN (SELECT record_id FROM record_lineage WHERE config_version = 'bad-fees-v2')),
i AS (
  SELECT *, ((captured_cents - refunded_cents) * 290 + 5000) // 10000 AS after_fee FROM p),
h AS (
  SELECT *, xor(xor(CAST(('0x' || substr(replace(payment_id, '-', ''), 1, 8)) AS BIGINT),
                    CAST(('0x' || substr(replace(payment_id, '-', ''), 9, 8)) AS BIGINT)),
                xor(CAST(('0x' || substr(replace(payment_id, '-', ''), 17, 8)) AS BIGINT),
                    CAST(('0x' || substr(replace(payment_id, '-', ''), 25, 8)) AS BIGINT))) AS u FROM i)
SELECT payment_id,
       CAST(((CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END) % 32 + 32) % 32 AS INTEGER) AS partition_id,
       amount_cents AS before_amount_cents, fee_bps AS before_fee_bps, fee_cents AS before_fee_cents,
       captured_cents AS before_captured_cents, refunded_cents AS before_refunded_cents,
       merchant_net_cents AS before_merchant_net_cents, status AS before_status,
       code_version AS before_code_version, config_version AS before_config_version,
       row_version AS before_row_version,
       amount_cents AS after_amount_cents, 290 AS after_fee_bps, CAST(after_fee AS BIGINT) AS after_fee_cents,
       captured_cents AS after_captured_cents, refunded_cents AS after_refunded_cents,
       CAST(captured_cents - refunded_cents - after_fee AS BIGINT) AS after_merchant_net_cents,
       status AS after_status, code_version AS after_code_version, config_version AS after_config_version,
       row_version AS after_row_version,
       CAST(after_fee - fee_cents AS BIGINT) AS delta_fee_cents
FROM h
"""


def plan_head(items: DataFrame, job_id: str, n: int = 20) -> DataFrame:
    """The ``n`` items of a job with the lowest payment ids, ranked; a bounded top-k."""
    top = items.filter(F.col("job_id") == F.lit(job_id)).orderBy("payment_id").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("job_id").orderBy("payment_id")))
    return ranked.select("rank", "payment_id", "partition_id", *flatten_image("before_image", "before"),
                         *flatten_image("after_image", "after"))


def item_digest() -> Column:
    """SHA-256 of one item's identity, partition and both images."""
    return F.sha2(F.to_json(F.struct("payment_id", "partition_id", "before_image", "after_image")), 256)


def _lanes(digest: Column) -> list[Column]:
    return [F.conv(F.substring(digest, 16 * i + 1, 16), 16, 10).cast("decimal(20,0)") for i in range(4)]


def fingerprint_of(items: DataFrame, by: tuple[str, ...] = ("job_id",)) -> DataFrame:
    """One digest per group of items that changes whenever any item's images or partition change.

    The digest hashes the item count and the exact sums of the four 64-bit lanes of every
    item digest. Sums are order-free, so each task adds up its own items first.
    """
    lanes = _lanes(item_digest())
    rows = items.select(*by, *[lane.alias(f"_l{i}") for i, lane in enumerate(lanes)])
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    summed = grouped.agg(F.count(F.lit(1)).alias("items"),
                         *[F.coalesce(F.sum(f"_l{i}"), F.lit(0)).alias(f"_s{i}") for i in range(4)])
    text = F.concat_ws(":", F.col("items").cast("string"), *[F.col(f"_s{i}").cast("string") for i in range(4)])
    return summed.select(*by, "items", F.sha2(text, 256).alias("fingerprint"))


def plan_summary_metrics() -> list[Column]:
    """Aggregate expressions for a plan's ``items`` count and ``fingerprint``, over item rows.

    They equal :func:`fingerprint_of` without grouping, and can be observed while the items
    are written, so persisting a plan needs no second pass over them.
    """
    count = F.count(F.lit(1))
    sums = [F.coalesce(F.sum(lane), F.lit(0)) for lane in _lanes(item_digest())]
    text = F.concat_ws(":", count.cast("string"), *[total.cast("string") for total in sums])
    return [count.alias("items"), F.sha2(text, 256).alias("fingerprint")]


def plan_fingerprint(items: DataFrame) -> DataFrame:
    """Fingerprint of every job's plan: ``job_id``, ``items``, ``fingerprint``."""
    return fingerprint_of(items)


def _image_select_sql(source: str, prefix: str) -> str:
    return ", ".join(f"{source}.{field} AS {prefix}_{column}" for field, column, _ in IMAGE_VALUE_FIELDS)


# The repair partition in SQL: XOR of the id's four 32-bit words, signed, floor modulo 32.
PARTITION_SQL = """CAST(((CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END) % 32 + 32) % 32 AS INTEGER)"""
WORDS_SQL = """xor(xor(CAST(('0x' || substr(replace(lower(payment_id), '-', ''), 1, 8)) AS BIGINT),
                    CAST(('0x' || substr(replace(lower(payment_id), '-', ''), 9, 8)) AS BIGINT)),
                xor(CAST(('0x' || substr(replace(lower(payment_id), '-', ''), 17, 8)) AS BIGINT),
                    CAST(('0x' || substr(replace(lower(payment_id), '-', ''), 25, 8)) AS BIGINT)))"""

REPRICE_SQL = f"""
SELECT payment_id,
       {", ".join(f"{column} AS before_{column}" for _, column, _ in IMAGE_VALUE_FIELDS)},
       amount_cents AS after_amount_cents, 290 AS after_fee_bps,
       CAST(((captured_cents - refunded_cents) * 290 + 5000) // 10000 AS BIGINT) AS after_fee_cents,
       captured_cents AS after_captured_cents, refunded_cents AS after_refunded_cents,
       CAST(captured_cents - refunded_cents - ((captured_cents - refunded_cents) * 290 + 5000) // 10000 AS BIGINT)
         AS after_merchant_net_cents,
       status AS after_status, code_version AS after_code_version, config_version AS after_config_version,
       row_version AS after_row_version
FROM (SELECT DISTINCT * FROM payments)
"""

PLAN_ITEM_KEYS_SQL = f"""
WITH j AS (SELECT job_id FROM repair_jobs WHERE status = 'RUNNING'),
     p AS (SELECT DISTINCT lower(payment_id) AS payment_id FROM payments),
     h AS (SELECT payment_id, {WORDS_SQL} AS u FROM p)
SELECT payment_id, {PARTITION_SQL} AS partition_id,
       sha256(lower((SELECT job_id FROM j)) || ':' || payment_id) AS repair_key
FROM h
"""

# The persisted plan in SQL, under the job id derived from the default parameters when no id is
# given: the MD5 of 'repair-plan:bad-fees-v2:290:32' laid out as a UUID.
REPAIR_PLAN_CREATE_SQL = f"""
WITH d AS (SELECT md5('repair-plan:bad-fees-v2:290:32') AS h),
j AS (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
             || '-' || substr(h, 21, 12) AS job_id FROM d)
SELECT (SELECT job_id FROM j) AS job_id, v.payment_id,
       sha256(lower((SELECT job_id FROM j)) || ':' || lower(v.payment_id)) AS repair_key, v.partition_id,
       v.before_row_version AS expected_row_version,
       {", ".join(f"v.before_{c}" for _, c, _ in IMAGE_VALUE_FIELDS)},
       {", ".join(f"v.after_{c}" for _, c, _ in IMAGE_VALUE_FIELDS)},
       'PENDING' AS state, CAST(0 AS INTEGER) AS attempt_count
FROM ({PLAN_PREVIEW_SQL}) v
"""


PLAN_HEAD_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY payment_id) AS INTEGER) AS rank, payment_id, partition_id,
         {_image_select_sql("before_image", "before")}, {_image_select_sql("after_image", "after")}
  FROM repair_items WHERE job_id = (SELECT job_id FROM repair_jobs WHERE status = 'RUNNING'))
WHERE rank <= 20
"""
