"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewercast.session import checkpoint_root

# Largest row count a dimension side may have to be broadcast.  Dimension
# tables here (plants, counties, county-days, runs) hold thousands of rows;
# the check keeps a surprise from shipping a large table to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most
    ``max_rows`` rows; otherwise leave the join strategy to the optimizer
    (a shuffled join, re-planned by adaptive execution).

    Meant for scanned dimension tables, whose count is cheap.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialized_rows(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder, its lineage
    cut, for a derived table that several later steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialized_dimension(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialize a derived dimension (an aggregate of the facts) once in the
    checkpoint folder, then broadcast it if its row count is within bounds.

    Writing it out means the size check does not compute the aggregate a
    second time, and the join that follows reads the stored rows.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    n = stored.limit(max_rows + 1).count()
    return F.broadcast(stored) if n <= max_rows else stored
