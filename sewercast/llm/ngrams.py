"""Character n-gram counts of all words, and Kneser-Ney weights from them.

Words are spelled out between start and end marks, so a model over them gives
every text a probability, unseen words included.  Spark counts the distinct
words first; each is then spelled once, however often it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewercast.llm.common import stored, text_rows

START, END = "\x02", "\x03"
HELD_ENTRIES = 300_000
CHARACTERS = 1 << 20  # unseen characters share the last rest evenly


def _sums(counts: Counter, key: str) -> pa.RecordBatch:
    names = [k.decode("utf-8", "replace") if isinstance(k, bytes) else k for k in counts]
    return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts.values(), pa.int64())], [key, "count"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over the column ``text`` (binary), words ending at ASCII white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for _, texts in text_rows(batches):
            for text in texts:
                if text:
                    counts.update(text.split())
                if len(counts) > HELD_ENTRIES:
                    yield _sums(counts, "word")
                    counts.clear()
        yield _sums(counts, "word")

    partial = docs.select("text").mapInArrow(run, "word string, count long")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def spelled_counts(words: DataFrame, order: int) -> DataFrame:
    """``gram`` and ``count`` of all ``order`` consecutive characters in ``word``, weighted by its ``count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch, found in text_rows(batches, "word"):
            for word, times in zip(found, batch.column(1).to_pylist(), strict=True):
                spelled = START * (order - 1) + word + END
                for i in range(len(word) + 1):
                    counts[spelled[i:i + order]] += times
                if len(counts) > HELD_ENTRIES:
                    yield _sums(counts, "gram")
                    counts.clear()
        yield _sums(counts, "gram")

    return words.select("word", "count").mapInArrow(run, "gram string, count long").groupBy("gram").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Level:
    """Discounted shares of the n-grams of one length, and what each context leaves to shorter ones."""

    grams: list[str]
    shares: list[float]
    contexts: list[str]
    rest: list[float]


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts of counts 1, 2 and more, from how many n-grams have each count."""
    if not n1 or not n2:
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5)
    return tuple(min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1))


def gram_levels(words: DataFrame, order: int) -> list[DataFrame]:
    """All n-grams of 1 to ``order`` characters in ``words``, by length: ``context``, ``gram``, ``count``, ``share`` and ``rest``.

    The longest n-grams count as often as they occur, shorter ones by the
    number of characters seen before them.  ``share`` is the n-gram's
    discounted part of its context, and ``rest`` what the context leaves to
    shorter ones.
    """
    levels = []
    counts = stored(spelled_counts(words, order), "gram-counts")
    for size in range(order, 0, -1):
        d1, d2, d3 = discounts(*counts.agg(*[F.count_if(F.col("count") == k) for k in range(1, 5)]).first())
        cut = F.when(F.col("count") == 1, d1).when(F.col("count") == 2, d2).otherwise(d3)
        grams = counts.select(F.substring("gram", 1, size - 1).alias("context"), "gram", "count", cut.alias("cut"))
        totals = grams.groupBy("context").agg(F.sum("count").alias("total"), F.sum("cut").alias("cuts"))
        levels.append(grams.join(totals, "context").select(
            "context", "gram", "count", ((F.col("count") - F.col("cut")) / F.col("total")).alias("share"),
            (F.col("cuts") / F.col("total")).alias("rest")))
        if size > 1:
            counts = stored(counts.groupBy(F.substring("gram", 2, size - 1).alias("gram")).agg(F.count("*").alias("count")), "gram-counts")
    return levels[::-1]


def gram_chances(words: DataFrame, order: int) -> DataFrame:
    """``gram``, ``count`` and ``chance`` of all ``order`` consecutive characters in ``words``: the interpolated modified
    Kneser-Ney probability of the last one after the others."""
    shorter, *longer = gram_levels(words, order)
    chances = shorter.select("gram", "count", (F.col("share") + F.col("rest") / CHARACTERS).alias("chance"))
    for size, level in enumerate(longer, 2):
        before = chances.select(F.col("gram").alias("end"), F.col("chance").alias("before"))
        chances = level.withColumn("end", F.substring("gram", 2, size - 1)).join(before, "end").select(
            "gram", "count", (F.col("share") + F.col("rest") * F.col("before")).alias("chance"))
    return chances


def kneser_ney_levels(words: DataFrame, order: int, least_share: float = 0.0) -> list[Level]:
    """Levels 1 to ``order`` of the model in this process's memory, where it gives unseen words a probability too.

    For a large vocabulary, ``least_share`` leaves out n-grams below that
    share of their level; their part goes to the shorter ones, so every
    context still adds up to one.
    """
    levels = []
    for grams in gram_levels(words, order):
        total = grams.agg(F.sum("count")).first()[0] or 0
        kept = grams.where(F.col("count") >= least_share * total).select("context", "gram", "share").toArrow()
        rest: dict[str, float] = {}
        contexts, names, shares = (kept.column(i).to_pylist() for i in range(3))
        for name, share in zip(contexts, shares, strict=True):
            rest[name] = rest.get(name, 1.0) - share
        levels.append(Level(names, shares, list(rest), [max(r, 1e-9) for r in rest.values()]))
    return levels
