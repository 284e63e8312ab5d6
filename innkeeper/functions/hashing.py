"""Repeatable hashes that do not depend on how data is partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**32: the range of an eight-hex-digit prefix, used to map it onto [0, 1).
PREFIX_RANGE = 4294967296


def md5_prefix_int(text: Column) -> Column:
    """Integer value of the first eight hex digits of the md5 digest of ``text``."""
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 8), 16, 10).cast("bigint")


def md5_unit(seed: int, key: Column) -> Column:
    """A number in [0, 1) drawn from ``seed || ':' || key``."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return md5_prefix_int(text) / F.lit(PREFIX_RANGE)


def row_hash(*cols: Column | str) -> Column:
    """64-bit hash of the given columns (xxHash64), used for surrogate keys."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


# Hex digits of the md5 digest kept for a surrogate key: 60 bits, always a
# non-negative bigint.
KEY_HEX_DIGITS = 15


def serialized(c: Column, type_name: str) -> Column:
    """Text form of a value used in key hashing: timestamps as microseconds
    since 1970 (those without time zone by their own clock, whatever the
    session's zone), everything else as its string cast, NULL as ``\\N``."""
    if type_name == "timestamp":
        text = F.unix_micros(c).cast("string")
    elif type_name == "timestamp_ntz":
        seconds = F.unix_date(c.cast("date")).cast("bigint") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
        text = (seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")).cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("\\N"))


def stable_key(df, *cols: str) -> Column:
    """Surrogate key of the named columns of ``df``: the first 15 hex digits of
    the md5 of their '|'-joined text, as a bigint.  It depends only on the
    values, never on partitioning or order, so reruns reproduce it."""
    types = dict(df.dtypes)
    parts = [serialized(F.col(c), types[c]) for c in cols]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, KEY_HEX_DIGITS), 16, 10).cast("bigint")
