"""Rebuild every payment and its history from its commands and repairs, and compare it with the stored one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.functions.pricing import fee_due
from ledgermend.operators.lifecycle import accepted, payment_lifecycle
from ledgermend.schemas import PAYMENT_COLUMNS

COMPARED = tuple(c for c in PAYMENT_COLUMNS if c not in ("payment_id", "updated_at"))


def repairs_of(items: DataFrame, *more: str) -> DataFrame:
    """The finished repairs of each payment in the order they can take effect, one per job, with ``more`` item columns."""
    done = items.filter(F.col("state").isin("APPLIED", "ROLLED_BACK"))
    repair = F.struct("expected_row_version", "job_id", (F.col("state") == "APPLIED").alias("applied"),
                      F.col("after_image.feeBps").alias("bps"), *more)
    return done.groupBy("payment_id").agg(F.array_sort(F.collect_set(repair)).alias("repairs"))


def effective(first: Column, last: Column) -> Column:
    """Those ``repairs`` of a payment that take effect, in order; null without any repairs.

    Commands alone take the version from ``first`` to ``last``. A repair takes effect when the
    version, with what earlier repairs added, is the one it expects: an applied one adds 1, one
    that was rolled back adds 2. Each comes as the version by commands alone that it follows
    (``after``), what it adds (``added``) and the ``repair`` itself.
    """
    def step(after: Column, repair: Column) -> Column:
        added = F.when(repair["applied"], F.lit(1).cast("long")).otherwise(F.lit(2).cast("long"))
        return F.struct(after.alias("after"), added.alias("added"), repair.alias("repair"))

    def take(state: Column, repair: Column) -> Column:
        expected = repair["expected_row_version"]
        now = step(expected - state["added"], repair)
        return F.when((expected >= state["next"]) & (now["after"] <= last), F.struct(
            (state["added"] + now["added"]).alias("added"), (expected + now["added"]).alias("next"),
            F.concat(state["steps"], F.array(now)).alias("steps"))).otherwise(state)

    none = F.filter(F.transform("repairs", lambda r: step(r["expected_row_version"], r)), lambda _: F.lit(False))
    start = F.struct(F.lit(0).cast("long").alias("added"), first.alias("next"), none.alias("steps"))
    return F.aggregate("repairs", start, take)["steps"]


def expected_payments(commands: DataFrame, items: DataFrame) -> DataFrame:
    """Every payment the command log creates, as its commands and repairs should have left it.

    The rate of an applied repair stays unless the payment is captured later.
    """
    steps = payment_lifecycle(commands).transitions
    done = (F.col("kind") == "command") & F.col("accepted")
    replayed = steps.groupBy("payment_id").agg(
        F.max(F.when(F.col("kind") == "final", F.struct(*COMPARED))).alias("p"),
        F.min(F.when(done, F.col("row_version"))).alias("first"),
        F.max(F.when(done & F.col("command").isin("CAPTURE", "DIRECT_CAPTURE"), F.col("row_version"))).alias("captured_at"))
    replayed = replayed.filter(F.col("p").isNotNull()).join(repairs_of(items), "payment_id", "left")
    changed = replayed.withColumn("steps", effective(F.col("first"), F.col("p.row_version")))
    rates = F.filter("steps", lambda s: s["repair"]["applied"] & (s["after"] >= F.coalesce("captured_at", F.lit(0))))
    added = F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + s["added"])
    rows = changed.select("payment_id", "p.*", added.alias("added"),
                          F.try_element_at(rates, F.lit(-1))["repair"]["bps"].alias("bps"))
    rows = rows.withColumn("fee_bps", F.coalesce("bps", "fee_bps")).withColumn(
        "row_version", F.col("row_version") + F.coalesce("added", F.lit(0))).withColumn(
        "fee_cents", fee_due(F.col("captured_cents"), F.col("refunded_cents"), F.col("fee_bps"))).withColumn(
        "merchant_net_cents", F.col("captured_cents") - F.col("refunded_cents") - F.col("fee_cents"))
    return rows.select("payment_id", *COMPARED)


HELD = ("fee_bps", "status", "captured_cents", "refunded_cents", "code_version", "config_version")


def payment_history(commands: DataFrame, items: DataFrame) -> DataFrame:
    """Every version each payment had, with what was charged and the time from which it held.

    Versions come from accepted commands and from repairs that took effect. A payment's last
    command brings its repairs along, so the log is replayed once and stays divided by payment. A
    version never begins before the one ahead of it, since clocks may run backwards; the version
    that a rolled-back repair wrote in between was never visible and has no row.
    """
    payment = Window.partitionBy("payment_id")
    done = accepted(payment_lifecycle(commands).transitions).select(
        "payment_id", F.col("row_version").alias("after"), F.col("command").alias("change"), F.col("ts").alias("at"),
        F.struct(*HELD).alias("held")).withColumn("last", F.max("after").over(payment))
    repairs = repairs_of(items, "completed_at").withColumnRenamed("payment_id", "repaired_id")
    joined = done.join(repairs, (F.col("payment_id") == F.col("repaired_id")) & (F.col("after") == F.col("last")), "left")

    sets_rate = F.when(F.col("change") != "REFUND", F.col("held.fee_bps"))
    command = F.struct("after", F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("added"), "change", "at",
                       sets_rate.alias("bps"), "held")
    repair = F.transform(effective(F.lit(0).cast("long"), F.col("last")), lambda s: F.struct(
        s["after"].alias("after"), (s["repair"]["expected_row_version"] + 1).alias("place"), s["added"].alias("added"),
        F.when(s["repair"]["applied"], "REPAIR").otherwise("ROLLBACK").alias("change"),
        s["repair"]["completed_at"].alias("at"), F.when(s["repair"]["applied"], s["repair"]["bps"]).alias("bps"),
        F.when(F.lit(False), F.col("held")).alias("held")))
    changes = joined.select("payment_id", F.inline(F.when(
        F.col("repairs").isNull(), F.array(command)).otherwise(F.concat(F.array(command), repair))))

    order = payment.orderBy("after", "place")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = changes.select(
        "payment_id", (F.col("after") + F.sum("added").over(upto)).alias("row_version"), "change",
        F.max("at").over(upto).alias("valid_from"), F.last("bps", ignorenulls=True).over(upto).alias("fee_bps"),
        F.last("held", ignorenulls=True).over(upto).alias("held"))
    fee = fee_due(F.col("held.captured_cents"), F.col("held.refunded_cents"), F.col("fee_bps"))
    return rows.select(
        "payment_id", "row_version", "change", "valid_from",
        F.lead("valid_from").over(payment.orderBy("row_version")).alias("valid_to"), "fee_bps", fee.alias("fee_cents"),
        (F.col("held.captured_cents") - F.col("held.refunded_cents") - fee).alias("merchant_net_cents"),
        *[f"held.{c}" for c in HELD[1:]])


def payment_reconciliation(commands: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments that are lost, that no command explains, or that differ from what they should be.

    ``differing`` names the columns of a changed payment; the others hold the expected values.
    """
    expected = expected_payments(commands, items).select("payment_id", F.struct(*COMPARED).alias("e"))
    stored = payments.select("payment_id", F.struct(*COMPARED).alias("s")).dropDuplicates(["payment_id"])
    differing = F.array_join(F.array(*[F.when(~F.col(f"e.{c}").eqNullSafe(F.col(f"s.{c}")), c)
                                       for c in sorted(COMPARED)]), ",")
    finding = F.when(F.col("s").isNull(), "MISSING").when(F.col("e").isNull(), "UNEXPLAINED").when(
        differing != "", "CHANGED")
    return expected.join(stored, "payment_id", "full").withColumn("finding", finding).filter(
        F.col("finding").isNotNull()).select(
        "payment_id", "finding", F.when(F.col("finding") == "CHANGED", differing).alias("differing"),
        *[F.col(f"e.{c}").alias(c) for c in (
            "merchant_id", "amount_cents", "fee_bps", "fee_cents", "merchant_net_cents", "status", "captured_cents",
            "refunded_cents", "code_version", "config_version", "row_version")])
