"""Intermediate tables in the shared work folder, and access to text as UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs a reread, not
    a recomputation of everything before.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_named(df: DataFrame, named: DataFrame) -> DataFrame:
    """The rows of df whose doc_id is in `named`, and few others, without a shuffle of df.

    The ids are noted in a bitmap of at most 4 MB (1024 pieces of 32,768
    bits), which is all that is broadcast, whatever the number of ids. Past
    some ten million ids more and more other rows pass, so an exact join must
    follow.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << 25))
    bits = (named.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("_piece"))
            .agg(F.bitmap_construct_agg(F.col("slot") % (1 << 15)).alias("_bits")))
    place = (slot % (1 << 15)).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1
    return (df.join(F.broadcast(bits), F.shiftright(slot, 15) == F.col("_piece")).where(marked)
            .select(*[df[c] for c in df.columns]))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and where each row starts and ends; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]
