"""Tells rows that surely have none of some ids apart, so that wide rows need not be moved for a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 MB of bits, however many ids there are. More ids set more of them, and fewer rows are told apart.
SKETCH_BITS = 1 << 24
BITMAP_BITS = 1 << 15


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those whose `column` may be among `ids` (one bigint column), and those where it is not.

    The first part has every row with one of the ids and a few others. Rows stay where they are: each id sets
    one bit, and all tasks get the bits.
    """

    def place(name: str) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(SKETCH_BITS))
        return F.shiftright(bit, 15), bit.bitwiseAND(F.lit(BITMAP_BITS - 1))

    bitmap, bit = place(ids.columns[0])
    marks = ids.dropna().select(bitmap.alias("_bitmap"), bit.alias("_bit")).repartition("_bitmap")
    marks = F.broadcast(marks.groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    bitmap, bit = place(column)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = (F.col("_bitmap") == bitmap) & (F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1) & F.col(column).isNotNull()
    return rows.join(marks, is_set, "left_semi"), rows.join(marks, is_set, "left_anti")
