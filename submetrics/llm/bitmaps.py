"""Semi-joins of wide rows with many numbers, by bitmaps instead of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_marked(rows: DataFrame, place: Column, marked: DataFrame) -> DataFrame:
    """The rows whose ``place`` is among the numbers in the only column of ``marked``.

    The numbers are broadcast as bitmaps, each of 4 KB for a run of 32,768 numbers, so
    they should lie close together. The rows stay where they are. A null matches nothing.
    """
    numbers = marked.toDF("number").where("number is not null")
    bitmaps = numbers.groupBy(F.bitmap_bucket_number("number").alias("run")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bitmaps["bits"], F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place) == bitmaps["run"]) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bitmaps), found, "left_semi")
