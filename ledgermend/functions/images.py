"""Payment images: the struct stored in plans and its flat before_/after_ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermend.schemas import IMAGE_FIELDS, IMAGE_VALUE_FIELDS


def image_of(prefix: str = "") -> Column:
    """The image struct built from a payment's flat columns (optionally prefixed)."""
    return F.struct(*[F.col(f"{prefix}{column}").cast(dtype).alias(field)
                      for field, column, dtype in IMAGE_FIELDS])


def flatten_image(image: str, prefix: str) -> list[Column]:
    """``before_amount_cents``-style columns from an image struct, without its payment id."""
    return [F.col(f"{image}.{field}").alias(f"{prefix}_{column}") for field, column, _ in IMAGE_VALUE_FIELDS]


def image_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{column}" for _, column, _ in IMAGE_VALUE_FIELDS]
