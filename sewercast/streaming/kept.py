"""Tables that jobs keep current: each batch of rows is merged by key, and
readers see the table as it was before or after a batch, never in between.

A table lies in hash buckets of its keys.  A merge writes the buckets that the
batch touches into a new folder ``version=<n>``, which counts once Spark has
marked it complete; all other buckets keep their files.  Merges keep the
newest row per key whatever order batches come in, so one that was cut short
or runs twice does no harm.  Older versions of a bucket stay on disk for
readers that still use them, until the storage's own retention removes them.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from sewercast.session import output_root

BUCKETS = 64
# Parts that the rows of a bucket are merged in, so that no task has to sort a whole one.
SLICES = 8
BATCH = StructField("batch", LongType(), True)


def stream_location(spark: SparkSession, name: str, source_dir: str) -> str:
    """Folder holding one stream's checkpoint and tables.

    Keyed by the job name and the landing folder it reads, so the same job
    over another folder never resumes from this one's progress, while a
    rerun over the same folder picks up where the last one stopped.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{output_root(spark)}/streams/{name}/{tag}"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return [str(f.getPath()) for f in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []]


def _version(path: str) -> int:
    return int(re.search(r"/version=(\d+)", path).group(1))


def _buckets(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each bucket's newest complete version."""
    complete = {_version(f) for f in _found(spark, f"{path}/version=*/_SUCCESS")}
    folders = sorted((f for f in _found(spark, f"{path}/version=*/bucket=*") if _version(f) in complete), key=_version)
    return {f.rsplit("=", 1)[1]: f for f in folders}


def _next_version(spark: SparkSession, path: str) -> str:
    last = max(map(_version, _found(spark, f"{path}/version=*")), default=0)
    return f"{path}/version={last + 1}"


def merge_rows(rows: DataFrame, path: str, keys: list[str], newest: list[str], buckets: int = BUCKETS) -> None:
    """Merge ``rows`` into the table at ``path``, keeping the row with the largest ``newest`` columns per key.

    Rows equal in both must be identical.  ``buckets`` must stay the same for a table.  Once the table has rows,
    ``rows`` are read twice, first to find the buckets they touch, so rows that are costly to work out should
    be stored first."""
    spark, schema = rows.sparkSession, rows.schema
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    arrived = rows.withColumn("bucket", bucket)
    current = _buckets(spark, path)
    if current:
        touched = [str(r.bucket) for r in arrived.select("bucket").distinct().collect()]
        if not touched:
            return
        stored = [current[b] for b in touched if b in current]
        if stored:
            arrived = arrived.unionByName(spark.read.schema(schema).parquet(*stored).withColumn("bucket", bucket))
    newest_in_bucket(arrived, keys, newest).select("bucket", *schema.fieldNames()).write.partitionBy("bucket").parquet(_next_version(spark, path))


def newest_in_bucket(rows: DataFrame, keys: list[str], newest: list[str]) -> DataFrame:
    """``newest_per_key`` for rows with their ``bucket``: each is sent once, to the task that merges and writes its slice."""
    part = F.pmod(F.shiftright(F.xxhash64(*keys), 32), F.lit(SLICES))
    return newest_per_key(rows.withColumn("slice", part).repartition("bucket", "slice"), ["bucket", "slice", *keys], newest)


def replace_rows(rows: DataFrame, path: str) -> None:
    """Let ``rows`` be all of the table at ``path``."""
    rows.write.parquet(_next_version(rows.sparkSession, path))


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a table kept by ``merge_rows``; none if nothing was merged yet."""
    folders = list(_buckets(spark, path).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_replaced(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of a table kept by ``replace_rows``; None if there is none yet."""
    complete = sorted(_found(spark, f"{path}/version=*/_SUCCESS"), key=_version)
    return spark.read.parquet(complete[-1].removesuffix("/_SUCCESS")) if complete else None


def newest_per_key(changes: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """One row per key: the change with the largest ``version`` columns.

    Columns other than the keys come back in their original order, version
    columns included.  Rows equal in key and version must be identical.
    """
    rest = [c for c in changes.columns if c not in keys]
    ordered = version + [c for c in rest if c not in version]
    grouped = changes.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_v"))
    return grouped.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in rest])


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything that has landed, then stop.

    The checkpoint records which files each batch read and the running
    state, so the next call starts after the last committed batch; a batch
    that failed before its commit is run again with the same id.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
