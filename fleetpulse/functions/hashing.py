"""Deterministic hashing: id-based data splits and row fingerprints.

Splits depend only on the id text, never on partitioning or row order, so an
asset keeps its split across runs and data sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Split cut points on a 0..99 bucket: below 70 train, below 85 validation, else test.
SPLIT_CUTS = (70, 85)


def md5_hash32(key: Column) -> Column:
    """First 8 hex digits of md5(utf-8 key) as a signed 32-bit integer."""
    unsigned = F.conv(F.substring(F.md5(key.cast("binary")), 1, 8), 16, 10).cast(T.LongType())
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return signed.cast(T.IntegerType())


def split_from_hash(h: Column, mode: str = "uniform") -> Column:
    """train/validation/test from a signed hash.

    ``uniform``: non-negative remainder (70/15/15).  ``signed``: remainder with
    the sign of the hash, as truncated division gives; every negative hash then
    lands in train (about 85/7.5/7.5).
    """
    hl = h.cast(T.LongType())
    if mode == "uniform":
        r = F.pmod(hl, F.lit(100))
    elif mode == "signed":
        r = hl % F.lit(100)
    else:
        raise ValueError(f"unknown split mode {mode!r}")
    lo, hi = SPLIT_CUTS
    return F.when(r < lo, "train").when(r < hi, "validation").otherwise("test")


def row_fingerprint(columns: list[str], types: dict[str, T.DataType]) -> Column:
    """SHA-256 hex of a canonical JSON encoding of the given columns.

    Every column is rendered as a JSON string (or JSON null), timestamps as
    epoch microseconds, so the text is independent of session time zone and
    distinguishes NULL, empty string, trailing spaces and case.
    """
    parts = []
    for name in columns:
        c = F.col(name)
        if isinstance(types[name], T.TimestampType):
            c = F.unix_micros(c).cast("string")
        else:
            c = c.cast("string")
        parts.append(c)
    encoded = F.to_json(F.array(*parts))
    return F.sha2(encoded, 256)


def seeded_uniform(key: Column, seed: int) -> Column:
    """A uniform [0,1) draw decided only by (key, seed)."""
    h = F.xxhash64(key, F.lit(int(seed)))
    return F.pmod(h, F.lit(1 << 53)).cast(T.DoubleType()) / F.lit(float(1 << 53))
