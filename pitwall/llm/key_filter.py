"""A membership filter of fixed size over any number of keys, built from Spark's bitmap functions.

A filter may say "maybe" for a key that was never added, but never "no" for one that was. It
is at most ``bits / 8`` bytes however large the key set is, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 1 << 26


def _slot(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def key_filter(keys: DataFrame, key: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """The filter over column ``key`` of ``keys``: up to ``bits / 32768`` bitmaps of 4 KB."""
    slot = _slot(F.col(key), bits)
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bitmap"))


def flag_members(df: DataFrame, key: str, members: DataFrame, flag: str,
                 bits: int = DEFAULT_BITS) -> DataFrame:
    """``df`` with a boolean ``flag``: false only where ``key`` is certainly not in ``members``."""
    slot = _slot(F.col(key), bits)
    position = F.bitmap_bit_position(slot)
    byte = F.substring(F.col("_bitmap"), (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
    return (df.join(F.broadcast(members), F.bitmap_bucket_number(slot) == F.col("_bucket"), "left")
            .withColumn(flag, F.coalesce(bit == 1, F.lit(False)))
            .drop("_bucket", "_bitmap"))
