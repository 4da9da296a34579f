"""Toxic passages as maximum-scoring segments of token log-odds.

Each word scores the log-odds of toxic against clean text, under a Dirichlet
prior that shrinks words with little evidence; a word with too little of its
own is scored by its stem, and all others score a small negative amount.  One
linear scan finds every maximal segment.  The chance that clean text of the
same length holds a segment as good follows an extreme-value law, and a
segment counts by how far it exceeds that law.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import fold_of, read_table, stored, text_rows
from sewercast.llm.labelled import labelled_sample

FOLDS, HELD_OUT = 5, 0
SAMPLE_ROWS = 10_000
PRIOR = 1.0
CAUTION = 2.5
LEAST_ODDS = 1.0
STEM = 4
ENOUGH = 10
EDGES = ".,;:!?\"'()[]"
CACHED_WORDS = 300_000


class WordScores(dict):
    """Score of each word as it stands in a text; ``None`` for a word without evidence."""

    def __init__(self, known: dict[str, float]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> float | None:
        bare = word.strip(EDGES)
        score = self.known.get(bare, self.known.get(bare[:STEM] + "*"))
        score = score if score and score > 0 else None
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = score
        return score


@dataclass(frozen=True)
class Lexicon:
    """Scores of words and stems (``stem*``), the score of all other words, and the calibration of segments."""

    known: dict[str, float]
    other: float = -0.05
    decay: float = 1.0  # of a clean segment's chance with its score
    scale: float = 0.0  # log of that chance's factor per word
    slope: float = 1.0
    offset: float = 0.0


def toxic_words(data: bytes | None) -> list[str]:
    return data.decode("utf-8", "replace").lower().split() if data else []


def token_contexts(sample: DataFrame) -> DataFrame:
    """Per word and stem, in how many different places, by the word before, ``toxic`` and ``clean`` texts hold it.

    Places that many near copies share count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches):
            seen = set()
            for label, text in zip(batch.column(1).to_pylist(), texts, strict=True):
                before = 0
                for word in toxic_words(text):
                    word = word.strip(EDGES)
                    if word:
                        seen.add((word, before, label))
                        seen.add((word[:STEM] + "*", before, label))
                        before = xxhash.xxh32_intdigest(word)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*seen, strict=True)], ["token", "before", "label"])

    places = sample.mapInArrow(run, "token string, before long, label long").distinct()
    return places.groupBy("token").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))


def token_scores(contexts: DataFrame) -> tuple[dict[str, float], float]:
    """Scores of words and stems, and the chance of a scoring word in clean text.

    The Dirichlet prior adds ``PRIOR`` places to either side of each token,
    and the log-odds are lowered by their uncertainty.  Those that stay under
    ``LEAST_ODDS`` count for nothing, so a topic or language that toxic texts
    favour adds up to nothing over a long text.  A scored token holds at
    least one in 100,000 toxic places, so there are at most 200,000.
    """
    total = contexts.where(~F.col("token").endswith("*")).agg(F.sum("toxic"), F.sum("clean")).first()
    n_toxic, n_clean = (float(x or 0) for x in total)
    if not n_toxic or not n_clean:
        return {}, 0.0
    a, b = F.col("toxic") + PRIOR, F.col("clean") + PRIOR
    odds = F.log(a / n_toxic) - F.log(b / n_clean)
    scored = contexts.withColumn("score", odds - CAUTION * F.sqrt(1 / a + 1 / b)).where(
        (F.col("toxic") >= ENOUGH) & (F.col("toxic") > n_toxic / 100_000))
    rows = scored.where((F.col("score") > LEAST_ODDS)).collect()
    known = {r["token"]: r["score"] for r in rows}
    endings: dict[str, list[int]] = {}
    for r in rows:
        if r["token"] != r["token"][:STEM] + "*":
            endings.setdefault(r["token"][:STEM] + "*", []).append(r["toxic"])
    for stem in [r for r in rows if r["token"].endswith("*")]:
        own = sorted(endings.get(stem["token"], []), reverse=True)
        if sum(own[:2]) >= 0.9 * stem["toxic"]:  # one or two words, not a stem with many endings
            del known[stem["token"]]
    stems = [t[:-1] for t in known if t.endswith("*")]
    # Words of a toxic stem that clean texts use often are cleared by their own counts.
    own = contexts.where(F.substring("token", 1, STEM).isin(stems) & ~F.col("token").endswith("*")
                         & (F.col("clean") >= ENOUGH) & (F.col("clean") > n_clean / 100_000)) if stems else None
    for r in own.collect() if own is not None else []:
        known.setdefault(r["token"], 0.0)
    return known, sum(r["clean"] for r in rows if not r["token"].endswith("*")) / n_clean


def maximal_segments(words: list[str], scores: WordScores, other: float) -> list[tuple[int, int, float]]:
    """Start, end (exclusive) and score of every maximal scoring segment, in linear time."""
    # Start, end, sum before, sum up to the end, and the nearest earlier segment with a lower sum before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for place, score in [(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s]:
        total += other * (place - last)
        start, before = place, total
        total, last = total + score, place + 1
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
        found.append((start, last, before, total, j))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def passages(words: list[str], scores: WordScores, model: Lexicon) -> list[tuple[int, int, float]]:
    """Segments that stand out, with the log of how unlikely clean text of this length is to hold one."""
    chance = model.scale + math.log(max(len(words), 1))
    found = [(a, b, model.decay * s - chance) for a, b, s in maximal_segments(words, scores, model.other)]
    return [x for x in found if x[2] > 0]


def calibrate(known: dict[str, float], share: float, rows: list[tuple[int, int, list[float]]]) -> Lexicon:
    """The lexicon with its extreme-value law and the final logistic curve.

    ``rows`` has label, word count and segment scores of each sampled text.
    The decay solves E[exp(decay * score)] = 1 over clean words, for the mean
    score of scoring words, and the factor is the one under which clean texts
    with a segment are as many as observed.
    """
    other = Lexicon(known).other
    mean = float(np.mean([s for s in known.values() if s > 0] or [1.0]))
    share = max(share, 1e-6)
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        value = share * math.exp(middle * mean) + (1 - share) * math.exp(middle * other)
        low, high = (middle, high) if value < 1 else (low, middle)
    clean = [(n, max(found, default=0.0)) for label, n, found in rows if not label and n]
    hits = sum(math.exp(min(low * best, 50.0)) for n, best in clean if best > 0)
    scale = math.log((hits + 1) / (sum(n for n, _ in clean) + 1))
    labels = np.array([label for label, *_ in rows], float)
    x = np.array([math.log1p(sum(max(0.0, low * s - scale - math.log(max(n, 1))) for s in found)) for _, n, found in rows])
    slope, offset = 1.0, 0.0
    for _ in range(50 if len(rows) else 0):  # damped Newton steps of a logistic fit with a slight pull to zero
        p = 1 / (1 + np.exp(-(slope * x + offset)))
        w = p * (1 - p)
        gradient = np.array([((labels - p) * x).sum() - 0.1 * slope, (labels - p).sum() - 0.1 * offset])
        curve = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.clip(np.linalg.solve(curve, gradient), -1, 1)
        slope, offset = slope + float(step[0]), offset + float(step[1])
    return Lexicon(known, other, low, scale, slope, offset)


def toxicity_scores(docs: DataFrame, model: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages`` (word spans from 0, end exclusive, with their excess).

    Null and empty texts hold no passage and get the lowest score.  Repeated
    rows each get their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model.known)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("excess", pa.float64())]))
        for batch, texts in text_rows(batches):
            spans = [passages(toxic_words(text), scores, model) for text in texts]
            total = np.log1p([sum(x for *_, x in found) for found in spans])
            score = 1 / (1 + np.exp(-(model.slope * total + model.offset)))
            lists = [[{"start": a, "end": b, "excess": x} for a, b, x in found] for found in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64()), pa.array(lists, kind)],
                                             ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, score double, passages array<struct<start:long,end:long,excess:double>>")


def train_toxicity(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from the bounded labelled sample; token scores and segment scores alone reach the driver."""
    sample = stored(labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, SAMPLE_ROWS), "toxicity-sample")
    known, share = token_scores(stored(token_contexts(sample), "token-contexts"))
    other = Lexicon(known).other

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(known)
        for batch, texts in text_rows(batches):
            words = [toxic_words(text) for text in texts]
            found = [[s for *_, s in maximal_segments(w, scores, other)] for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([len(w) for w in words], pa.int64()), pa.array(found, pa.list_(pa.float64()))],
                ["label", "words", "segments"])

    rows = sample.mapInArrow(run, "label int, words long, segments array<double>").collect()
    return calibrate(known, share, [tuple(r) for r in rows])


def toxicity_scores_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's toxicity score, with the fold that no label was learned from marked."""
    docs = read_table(spark, table_dir, "documents")
    model = train_toxicity(docs, read_table(spark, table_dir, "labels"))
    return toxicity_scores(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
