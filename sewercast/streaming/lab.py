"""Current, deduplicated lab-result table kept from the lab feed as it lands.

Every batch is merged into a table in hash buckets that holds the latest
arrival per result id.  Because "latest" is decided by ``ingested_at`` and not
by batch order, a result that lands late with an older arrival time never
replaces a newer version, and no row is dropped for lateness.  No streaming
state is kept, so the state store does not grow with the number of results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sewercast.sources.tables import LAB_RESULTS, stream_table
from sewercast.streaming.kept import merge_rows, read_merged, run_until_caught_up


def merge_lab_results(batch: DataFrame, location: str) -> None:
    """Merge a batch of arrivals into the table kept at ``location``."""
    merge_rows(batch.select(*LAB_RESULTS.fieldNames()), f"{location}/results", ["result_id"], ["ingested_at"])


def update_lab_results_clean(spark: SparkSession, landing_dir: str, location: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Merge every lab file landed in ``landing_dir`` into the clean table."""
    stream = stream_table(spark, landing_dir, "lab_results", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(lambda batch, _: merge_lab_results(batch, location)), f"{location}/checkpoint")


def read_lab_results_clean(spark: SparkSession, location: str) -> DataFrame:
    """The clean table: one row per result id, its latest arrival as stored."""
    return read_merged(spark, f"{location}/results", LAB_RESULTS)
