"""Deterministic keys: repair partitions, repair keys and ids derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _word(hex32: Column, index: int) -> Column:
    return F.conv(F.substring(hex32, 8 * index + 1, 8), 16, 10).cast("long")


def uuid_hash(uuid_text: Column) -> Column:
    """The 32-bit hash of a UUID: XOR of its four big-endian words, read as signed.

    This equals the JDK's ``UUID.hashCode`` for the same id.
    """
    hex32 = F.regexp_replace(F.lower(uuid_text), "-", "")
    mixed = _word(hex32, 0).bitwiseXOR(_word(hex32, 1)).bitwiseXOR(_word(hex32, 2)).bitwiseXOR(_word(hex32, 3))
    return F.when(mixed >= F.lit(2 ** 31), mixed - F.lit(2 ** 32)).otherwise(mixed)


def repair_partition(payment_id: Column, partitions: int) -> Column:
    """Floor modulo of :func:`uuid_hash` by the partition count, always non-negative."""
    if partitions <= 0:
        raise ValueError("partitions must be positive")
    return F.pmod(uuid_hash(payment_id), F.lit(partitions)).cast("int")


def repair_key(job_id: Column, payment_id: Column) -> Column:
    """Lower-case hex SHA-256 of ``job_id:payment_id``."""
    return F.sha2(F.concat(F.lower(job_id), F.lit(":"), F.lower(payment_id)), 256)


def natural_uuid(*parts: Column | str) -> Column:
    """A UUID-shaped id from the MD5 of its natural key, so a retried task writes the same id."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws(":", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                       F.substring(digest, 17, 4), F.substring(digest, 21, 12))


def natural_uuid_text(*parts: str) -> str:
    """Driver-side twin of :func:`natural_uuid` for ids of single rows such as job ids."""
    import hashlib

    digest = hashlib.md5(":".join(parts).encode()).hexdigest()
    return f"{digest[:8]}-{digest[8:12]}-{digest[12:16]}-{digest[16:20]}-{digest[20:]}"
