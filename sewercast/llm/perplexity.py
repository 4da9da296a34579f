"""Rule-based document quality: repetition rules and perplexity bands by language.

A modified Kneser-Ney model of all words gives every n-gram its probability.
Tasks know those of the commonest n-grams, in sorted arrays of hashes; those
of all others are joined to the documents.  A document is rejected if its
perplexity falls outside the band of its language, either way: too high is
noise, too low is repetition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import read_table, stored, text_rows
from sewercast.llm.decontaminate import small_side
from sewercast.llm.ngrams import CHARACTERS, END, START, Level, gram_chances, word_counts

ORDER = 5
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20  # percent of words
LOWER_WIDTH, UPPER_WIDTH = 4.0, 5.0  # in spreads
LEAST_SPREAD = 0.002
CACHED_WORDS = 400_000
LISTED_GRAMS = 1_000_000  # n-grams whose probability every task knows


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters that end at each position of ``codes``; needs that many before it."""
    total = np.full(len(codes) - length + 1, length, np.uint64)
    for i in range(length):
        total = (total ^ codes[i:len(codes) - length + 1 + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def hash_table(grams: list[str], values: list[float], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of n-grams of one length, and their values."""
    if length:
        codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
        keys = gram_hashes(codes, length)[::length] if len(codes) else np.zeros(0, np.uint64)
    else:
        keys = np.full(len(grams), 0, np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array(values, np.float32)[order]


def looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    """The value of each hash, or ``missing``."""
    if not len(table[0]):
        return np.full(len(keys), missing, np.float32)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], np.float32(missing))


def spelled(words: list[str], order: int) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """All words between marks as one text, its codes, the places of their characters and ends, and where each word's begin among these."""
    pad = order - 1
    text = "".join(START * pad + w + END for w in words)
    sizes = np.fromiter((len(w) + 1 for w in words), int, len(words))
    begins = np.r_[0, sizes.cumsum()[:-1]][:len(words)]
    places = np.arange(sizes.sum()) + np.repeat(pad * np.arange(1, len(words) + 1), sizes)
    return text, np.frombuffer(text.encode("utf-32-le"), np.uint32), places, begins


class HashedModel:
    """Shares and rests by n-gram hash, each level in sorted arrays."""

    def __init__(self, levels: list[Level]):
        self.order = len(levels)
        self.tables = [(hash_table(level.grams, level.shares, k), hash_table(level.contexts, level.rest, k - 1))
                       for k, level in enumerate(levels, 1)]

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log10 probability of each word's characters and its end."""
        _, codes, places, begins = spelled(words, self.order)
        chance = np.full(len(places), 1 / CHARACTERS)
        for k, (shares, rests) in enumerate(self.tables, 1):
            before = gram_hashes(codes, k - 1)[places - k + 1] if k > 1 else np.zeros(len(places), np.uint64)
            chance = looked_up(shares, gram_hashes(codes, k)[places - k + 1], 0.0) + looked_up(rests, before, 1.0) * chance
        return np.add.reduceat(np.log10(chance), begins) if len(words) else np.zeros(0)


class ListedGrams:
    """Log10 probabilities of the commonest n-grams of ``order`` characters."""

    def __init__(self, grams: list[str], logs: list[float], order: int):
        self.order, self.table = order, hash_table(grams, logs, order)

    def scores(self, words: list[str]) -> tuple[np.ndarray, dict[int, list[str]]]:
        """Each word's log10 probability without its unlisted n-grams, and those n-grams by the word's position."""
        text, codes, places, begins = spelled(words, self.order)
        if not words:
            return np.zeros(0), {}
        starts = places - self.order + 1
        logs = looked_up(self.table, gram_hashes(codes, self.order)[starts], np.nan).astype(float)
        missing = np.flatnonzero(np.isnan(logs))
        logs[missing] = 0.0
        unlisted: dict[int, list[str]] = {}
        for word, start in zip((np.searchsorted(begins, missing, "right") - 1).tolist(), starts[missing].tolist(), strict=True):
            unlisted.setdefault(word, []).append(text[start:start + self.order])
        return np.add.reduceat(logs, begins), unlisted


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """How many words lie in a window of ``size`` words that the text holds twice or more."""
    shifted = [words[i:] for i in range(size)]
    if len(set(zip(*shifted, strict=False))) == len(shifted[-1]):
        return 0
    windows = list(zip(*shifted, strict=False))
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def rule_counts(data: bytes) -> tuple[list[bytes], tuple[int, int, int, int, int]]:
    """Words, then their number and characters, symbols, lines equal to an earlier one, and repeated words."""
    words, text = data.split(), data.decode("utf-8", "replace")
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    return words, (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
                   len(lines) - len(set(lines)), repeated_words(words))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, listed: ListedGrams) -> DataFrame:
    """Rule counts of every document, the log10 probability ``score`` of its listed n-grams, and all others in ``unlisted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        rare: dict[bytes, list[str]] = {}
        for batch, texts in text_rows(batches):
            for start in range(0, len(texts), 500):
                rows = [rule_counts(text or b"") for text in texts[start:start + 500]]
                if len(known) > CACHED_WORDS:
                    known, rare = {}, {}
                new = list(set().union(*[words for words, _ in rows]).difference(known))
                for i in range(0, len(new), 50_000):
                    part = new[i:i + 50_000]
                    scores, unlisted = listed.scores([w.decode("utf-8", "replace") for w in part])
                    known.update(zip(part, scores.tolist(), strict=True))
                    rare.update((part[k], grams) for k, grams in unlisted.items())
                piece = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:3], *[pa.array(c, pa.int64()) for c in zip(*[n for _, n in rows], strict=True)],
                     pa.array([sum(map(known.__getitem__, words)) for words, _ in rows], pa.float64()),
                     pa.array([[g for w in words if w in rare for g in rare[w]] for words, _ in rows], pa.list_(pa.string()))],
                    ["row", "doc_id", "lang", *COUNTS, "score", "unlisted"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.col("text").cast("binary")).mapInArrow(
        run, f"row long, doc_id long, lang string, {', '.join(f'{c} long' for c in COUNTS)}, score double, unlisted array<string>")


def with_surprise(docs: DataFrame) -> DataFrame:
    """``docs`` with its rule counts and ``surprise``, the log10 perplexity by character under a model of all their words
    (null without words)."""
    words = stored(word_counts(docs.select(F.col("text").cast("binary"))), "word-counts")
    chances = stored(gram_chances(words, ORDER).select("gram", "count", F.log10("chance").alias("log")), "gram-chances")
    least, size = 0, chances.count()
    if size > LISTED_GRAMS:
        least = chances.agg(F.percentile_approx("count", 1 - LISTED_GRAMS / size, 100_000)).first()[0]
    common = chances.where(F.col("count") > least).select("gram", "log").toArrow()
    listed = ListedGrams(common.column(0).to_pylist(), common.column(1).to_pylist(), ORDER)
    found = stored(measured(docs, listed), "document-rules")
    rare = found.select("row", F.explode("unlisted").alias("gram")).join(chances.where(F.col("count") <= least), "gram").groupBy(
        "row").agg(F.sum("log").alias("rare"))
    total = F.col("score") + F.coalesce("rare", F.lit(0.0))
    return found.drop("unlisted").join(rare, "row", "left").select(
        "doc_id", "lang", *COUNTS, F.when(F.col("n_words") > 0, -total / (F.col("n_words") + F.col("word_chars"))).alias("surprise"))


def judge_documents(docs: DataFrame, lower: float = LOWER_WIDTH, upper: float = UPPER_WIDTH) -> DataFrame:
    """Every row's rule counts, ``base_failed`` and ``kept``.

    The band of a language reaches from ``lower`` spreads below to ``upper``
    above the median over its documents that pass the rules; a spread is half
    the distance between the 16th and 84th percentiles.  Short documents vary
    more, so the band widens with the square root of one hundred words over
    their length.  Null and empty texts have no words and fail; a null
    language is a language of its own.
    """
    found = stored(with_surprise(docs), "document-surprise").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    marks = found.where(~F.col("base_failed")).groupBy("lang").agg(F.percentile_approx("surprise", [0.16, 0.5, 0.84], 10_000).alias("marks"))
    bands = marks.select("lang", F.col("marks")[1].alias("middle"),
                         F.greatest((F.col("marks")[2] - F.col("marks")[0]) / 2, F.lit(LEAST_SPREAD)).alias("spread"))
    spread = F.col("spread") * F.sqrt(1 + F.lit(100.0) / F.greatest("n_words", F.lit(1)))
    inside = (F.col("surprise") - F.col("middle")).between(-lower * spread, upper * spread)
    return found.join(small_side(stored(bands, "language-bands")), "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))


def quality_rules_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's rule counts and verdict."""
    return judge_documents(read_table(spark, table_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "surprise")
