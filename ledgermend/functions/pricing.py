"""Fee arithmetic: the fee due at a rate, rounding half up, computed exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BPS = 10_000


def fee_due(captured: Column, refunded: Column, bps: Column) -> Column:
    """``floor(((captured - refunded) * bps + 5000) / 10000)`` without 64-bit overflow.

    The product is widened to ``decimal(38,0)``, which holds it exactly; the result fits a
    long again because ``bps`` is at most 10000.
    """
    base = (captured - refunded).cast("decimal(38,0)")
    return F.floor((base * bps + F.lit(5000)) / F.lit(MAX_BPS)).cast("long")


def bps_valid(bps: Column) -> Column:
    return bps.isNotNull() & bps.between(0, MAX_BPS)


def fee_inputs_invalid(captured: Column, refunded: Column, bps: Column) -> Column:
    """True when a fee cannot be priced: negative amounts, refund above capture, bad rate."""
    return ((captured < 0) | (refunded < 0) | (refunded > captured)
            | (bps < 0) | (bps > MAX_BPS))


def checked_fee_due(captured: Column, refunded: Column, bps: Column, row_id: Column) -> Column:
    """:func:`fee_due`, failing the query on a row whose inputs cannot be priced."""
    message = F.concat(F.lit("cannot price payment "), F.coalesce(row_id, F.lit("<null>")),
                       F.lit(": amounts must satisfy 0 <= refunded <= captured and 0 <= bps <= 10000"))
    return F.when(fee_inputs_invalid(captured, refunded, bps), F.raise_error(message)) \
        .otherwise(fee_due(captured, refunded, bps))
