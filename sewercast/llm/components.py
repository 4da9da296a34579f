"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewercast.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))")).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has long columns ``src`` and ``dst``.  Each turn links every
    node's larger neighbours to its smallest one, then its smaller
    neighbours likewise, until nothing changes; the edges then are stars.
    Turns store their edges in the shared folder, and only a count and a
    checksum reach the driver.
    """
    pair = [F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")]
    now = stored(edges.where("src <> dst").select(*pair).distinct(), "components")
    state = _state(now)
    while state[0]:
        both = now.union(now.select("dst", "src"))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = (both.join(lowest, "src").where("dst > src and dst <> low")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        large = large.distinct()
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (large.join(lowest, "src").where("dst <> low")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        now = stored(small.union(lowest).where("src <> dst").distinct(), "components")
        before, state = state, _state(now)
        if state == before:
            break
    roots = now.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return now.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)
