"""Shared steps: stored intermediates, word splitting and document keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what lies before, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(data: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words of UTF-8 text, split at ASCII white space."""
    return data.lower().split() if data else []


def fold_of(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the column ``key``, a number of its own for each row, in the order of ``doc_id``.

    The ids themselves serve if every row has one that no other row has.
    Otherwise the sorted rows are numbered and stored, those without an id last.
    """
    doc_id = F.col("doc_id").cast("long")
    if docs.groupBy(doc_id.alias("id")).count().where("id is null or count > 1").isEmpty():
        return docs.withColumn(key, doc_id)
    # The text's hash spreads rows that share an id, or have none, over several tasks.
    rows = docs.orderBy(doc_id.asc_nulls_last(), F.xxhash64("text"))
    return stored(rows.withColumn(key, F.monotonically_increasing_id()), "keyed-rows")


def text_rows(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list]]:
    """Each Arrow batch with the Python values of its text column."""
    for batch in batches:
        yield batch, batch.column(batch.schema.get_field_index(column)).to_pylist()
