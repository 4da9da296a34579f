"""Document quality from boosted trees over statistics of the text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.boosting import Trees, fit
from sewercast.llm.common import fold_of, read_table, text_rows
from sewercast.llm.labelled import labelled_sample

FOLDS, HELD_OUT = 3, 1
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n", bytes(range(128, 256)))
STATISTICS = len(CLASSES) + 10


def text_statistics(data: bytes | None) -> list[float]:
    """Length, character shares, word lengths and repetition of a UTF-8 text; all zero without words."""
    words = data.split() if data else []
    if not words:
        return [0.0] * STATISTICS
    size, count = len(data), len(words)
    seen = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        *[(size - len(data.translate(None, c))) / size for c in CLASSES],
        np.log(size), np.log(count), size / count, max(map(len, seen)), len(seen) / count,
        max(seen.values()) / count, again / count, len(set(lines)) / len(lines), count / len(lines),
        sum(n for w, n in seen.items() if len(w) <= 3) / count]


def statistics_matrix(texts: list[bytes | None]) -> np.ndarray:
    return np.array([text_statistics(text) for text in texts], float).reshape(-1, STATISTICS)


def fit_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees fitted on the labelled sample; its statistics, not its texts, reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(statistics_matrix(texts).tolist(), pa.list_(pa.float64())), batch.column(1)], ["values", "label"])

    rows = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT).mapInArrow(run, "values array<double>, label int").collect()
    values = np.array([r["values"] for r in rows], float).reshape(-1, STATISTICS)
    return fit(values, np.array([r["label"] for r in rows], float))


def quality_scores(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row; null and empty texts are scored alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(statistics_matrix(texts)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, score double")


def quality_scores_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's quality score, with the fold that no label was learned from marked."""
    docs = read_table(spark, table_dir, "documents")
    model = fit_quality(docs, read_table(spark, table_dir, "labels"))
    return quality_scores(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores under one half."""
    model = fit_quality(docs, labels)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(model.score(statistics_matrix(texts.tolist())))

    return docs.where(score(F.col("text").cast("binary")) >= 0.5)
