"""Reproducible shuffle into shards by a keyed permutation of row numbers.

Rows are numbered in document order across the whole table.  A Feistel
network permutes the numbers: it is a bijection on a power-of-four range, and
numbers that land outside the table are permuted again until they fall
inside (cycle walking), which keeps it a bijection on the table.  Shard and
slot of any row follow from its permuted number alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import read_table, stored

SHARDS = 16
SEED = 20240229
ROUNDS = 4


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit multiply-and-shift mixer, the network's round function."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, count: int, seed: int = SEED) -> np.ndarray:
    """Place of each row number in the shuffled order of ``count`` rows."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [(seed * ROUNDS + r) & 0xFFFFFFFFFFFFFFFF for r in range(ROUNDS)]
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(count)]
    return out.astype(np.int64)


def number_rows(df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``df`` with a gapless ``_row_number`` from 0 in the order of ``order``, and the row count.

    The rows are range-partitioned and sorted, then stored, so partition
    offsets and rows always belong together.  Only one count per partition
    reaches the driver.
    """
    placed = stored(
        df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()), "row-numbers")
    part = F.shiftright("_place", 33)
    counts = sorted((r["part"], r["n"]) for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    offsets, total = [], 0
    for number, n in counts:
        offsets.append((number, total - (number << 33)))
        total += n
    table = df.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    numbered = placed.withColumn("_part", part).join(F.broadcast(table), "_part")
    return numbered.withColumn("_row_number", F.col("_place") + F.col("_offset")).drop("_part", "_place", "_offset"), total


def assign_shards(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Shard sizes differ by one row at most.  The same rows and seed always
    give the same places.  Rows equal in all ``order`` columns take
    neighbouring numbers in any order; null keys come first; an empty table
    gives an empty result.
    """
    numbered, total = number_rows(df, order)

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    place = numbered.withColumn("_shuffled", shuffled("_row_number"))
    return (place.withColumn("shard", (F.col("_shuffled") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_shuffled") / shards).cast("long"))
            .drop("_shuffled", "_row_number"))


def shard_documents_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and text checksum; null texts count as empty."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
