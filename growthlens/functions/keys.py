"""Hashed keys: surrogate keys for sessions and people, and hash-based experiment arms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a NULL part of a surrogate key, so (NULL, 1) and ('', 1) hash differently.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def md5_hex(c: str | Column) -> Column:
    """Lowercase hex MD5 of the value's UTF-8 text."""
    return F.md5(F.col(c) if isinstance(c, str) else c)


def surrogate_key(*parts: str | Column) -> Column:
    """MD5 hex of the parts as text joined by ``-``; a NULL part hashes as a fixed marker."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *cols))


def packed_id(c: str | Column) -> Column:
    """An id in fewer bytes, to compare or shuffle many: 32 lowercase hex digits take 17, other text stays as it is.

    Different ids stay different, since the byte FF, which marks packed digits, occurs in no UTF-8 text.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.concat(F.unhex(F.lit("FF")), F.unhex(col))
    return F.when(col.rlike("^[0-9a-f]{32}\\z"), digits).otherwise(col.cast("binary"))


def unpacked_id(c: str | Column) -> Column:
    """The id that ``packed_id`` packed."""
    col = F.col(c) if isinstance(c, str) else c
    packed = F.substring(col, 1, 1) == F.unhex(F.lit("FF"))
    return F.when(packed, F.lower(F.substring(F.hex(col), 3, 32))).otherwise(col.cast("string"))


def hash_bucket(c: str | Column, buckets: int = 2) -> Column:
    """First 32 bits of the MD5 of the id, read as an unsigned integer, modulo ``buckets``."""
    head = F.substring(md5_hex(c), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(buckets))


def hash_arm(c: str | Column) -> Column:
    """'test' when the id's 32-bit MD5 prefix is even, else 'control'; NULL ids get NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.when(hash_bucket(col, 2) == 0, "test").otherwise("control"))
