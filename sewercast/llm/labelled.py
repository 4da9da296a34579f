"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewercast.llm.common import fold_of

SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` (binary) and ``label`` of at most ``rows`` labelled documents outside the held-out fold.

    The sample is the labelled ids with the smallest hashes, so it is the
    same in every run.  Rows without a label, or labelled null, are not used.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .where(fold_of(F.col("doc_id"), folds) != held_out)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # Never more than ``rows`` pairs of numbers.
    return docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(chosen), "doc_id").select("text", "label")
