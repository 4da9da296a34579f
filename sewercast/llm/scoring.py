"""Language-model scores of documents, under a trie of all word triples of the training texts.

The trie is cut into shards by the middle word of a triple, so its size may
grow with the corpus and no task or driver ever holds it whole.  Texts are
sent to the shards as triples, once: a shard first builds its trie from those
of the training texts, then returns what it adds to every text's score, and
the parts are summed.

The commonest words would make single shards too large.  After one of them,
the word before it joins in the choice of the shard, and both count as one
context.
"""

from __future__ import annotations

import math
import pickle
import struct
import tempfile
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import fold_of, read_table, stored, text_rows, with_row_key, words_of
from sewercast.llm.trie import WordTrie, write_trie

FOLDS, HELD_OUT = 10, 0
SMOOTHING = 0.1
LISTED_WORDS = 1_500_000  # words whose counts every task knows; those of rarer ones are joined to the scores
COMMON_SHARE = 1 / 1000  # of all words; so there are at most a thousand such words
SHARD_WORDS = 2_000_000
CHUNK_WORDS = 500_000
CACHED_WORDS = 400_000
HELD_BYTES = 64 << 20  # a task keeps this much of a shard's packed triples in memory, and more in a file of its own
END, BEGIN = 1, 2  # keys of the marks around a text
UNLISTED = ("row", "key", "chance", "rest")
SCORED = pa.schema([("chunk", pa.int64()), *[(c, pa.binary()) for c in ("rows", "scores", "counts")],
                    ("bucket", pa.int64()), *[(c, pa.binary()) for c in UNLISTED]])


class Vocabulary(dict):
    """Numbers the words asked for; ``keys_by_number`` has their 64-bit hashes."""

    def __init__(self) -> None:
        super().__init__({"": 0, "end": END, "begin": BEGIN})  # no words, which are bytes
        self.keys_by_number = array("Q", [0, END, BEGIN])

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.keys_by_number.append(xxhash.xxh64_intdigest(word, 42))
        return number


@dataclass(frozen=True)
class WordList:
    """Listed words by key, their 32-bit codes, and training counts by code; common words are listed too.

    The commonest word has the lowest code, so codes pack well.
    """

    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    common: np.ndarray
    total: float

    @staticmethod
    def of(keys: np.ndarray, counts: np.ndarray, texts: int, words: int, distinct: int) -> WordList:
        """``words`` and ``distinct`` are those of all training texts, listed or not."""
        ranked = np.argsort(-counts)
        keys, counts = keys[ranked], counts[ranked]
        order = np.argsort(keys)
        total = words + texts + SMOOTHING * (distinct + bool(texts) + 1)
        common = np.r_[keys[counts > COMMON_SHARE * words], np.uint64(BEGIN)]
        return WordList(keys[order], (order + BEGIN + 1).astype(np.uint32), np.r_[0, texts, 0, counts], np.sort(common), total)

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        """Codes of words; marks keep their value, and unlisted words have codes from ``len(counts)`` on."""
        size = len(self.counts)
        codes = (size + keys % np.uint64(2 ** 32 - size)).astype(np.uint32)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            codes = np.where(self.keys[at] == keys, self.codes[at], codes)
        return np.where(keys <= BEGIN, keys, codes).astype(np.uint32)

    def alone(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each listed word without its context; 0 for the others, whose counts are not known here."""
        size = len(self.counts)
        return np.where(codes < size, (self.counts[np.minimum(codes, size - 1)] + SMOOTHING) / self.total, 0.0)


def keyed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with whole texts, about ``CHUNK_WORDS`` at a time, their token counts, numbered tokens, and the keys by number.

    Two marks stand before each text.
    """
    words = Vocabulary()
    for batch, texts in text_rows(batches):
        begin, tokens, ends = 0, [], [0]
        for i, text in enumerate(texts):
            tokens += (BEGIN, BEGIN)
            tokens.extend(map(words.__getitem__, words_of(text)))
            tokens.append(END)
            ends.append(len(tokens))
            if len(tokens) > CHUNK_WORDS or i == len(texts) - 1:
                yield (batch.slice(begin, i + 1 - begin), np.diff(ends) - 2, np.array(tokens, np.int32),
                       np.array(words.keys_by_number, np.uint64))
                begin, tokens, ends = i + 1, [], [0]
                if len(words) > CACHED_WORDS:
                    words = Vocabulary()


def word_totals(docs: DataFrame) -> DataFrame:
    """``key`` of every word of ``docs``, its ``count`` in the texts not held out, and its ``total`` in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sizes, tokens, keys in keyed_texts(batches):
            held_out = np.repeat(rows.column("held_out").to_numpy(zero_copy_only=False), sizes + 2)
            total, unseen = np.bincount(tokens, minlength=len(keys)), np.bincount(tokens[held_out], minlength=len(keys))
            used = np.flatnonzero(total)
            used = used[used > BEGIN]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[used].view(np.int64)), pa.array((total - unseen)[used]), pa.array(total[used])], ["key", "count", "total"])

    partial = docs.mapInArrow(run, "key long, count long, total long")
    return partial.groupBy("key").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))


def packed(values: np.ndarray) -> bytes:
    """Unsigned numbers compressed byte by byte, all lowest bytes first."""
    cells = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return struct.pack("<BQ", values.itemsize, len(values)) + (pa.compress(cells, "zstd", asbytes=True) if cells else b"")


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    width, size = struct.unpack_from("<BQ", data)
    cells = pa.decompress(data[9:], width * size, "zstd") if size else b""
    return np.ascontiguousarray(np.frombuffer(cells, np.uint8).reshape(width, size).T).view(f"u{width}").ravel()


def triples_of(sizes: np.ndarray, tokens: np.ndarray, keys: np.ndarray, words: WordList, shards: int) -> tuple[np.ndarray, ...]:
    """Shard, 32-bit key of the middle word and codes of the first and last, for every token that is not a mark before a text."""
    used = np.flatnonzero(np.bincount(tokens, minlength=len(keys)))
    codes, common = np.zeros(len(keys), np.uint32), np.zeros(len(keys), bool)
    codes[used], common[used] = words.codes_of(keys[used]), np.isin(keys[used], words.common)
    place = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    first, middle, last = tokens[place - 2], tokens[place - 1], tokens[place]
    joined, head = common[middle], keys[middle]
    both = (head ^ (keys[first] * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    head = np.where(joined, both ^ (both >> np.uint64(32)), head)
    shard = (head & np.uint64(0xFFFFFFFF)) % np.uint64(shards)
    return shard, (head >> np.uint64(32)).astype(np.uint32), np.where(joined, np.uint32(0), codes[first]), codes[last]


def _paired(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two 32-bit numbers in one, which sorts faster."""
    return (high.astype(np.uint64) << np.uint64(32)) | low


def text_counts(rows: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, keys: np.ndarray, words: WordList) -> bytes:
    """Rows, their numbers of words, and known words and base scores summed over listed words, packed as one."""
    tokens = tokens[tokens > BEGIN]
    text = np.repeat(np.arange(len(sizes)), sizes - 1)
    used = np.flatnonzero(np.bincount(tokens, minlength=1))
    codes = words.codes_of(keys[used])
    there = codes < len(words.counts)
    known, logs = np.zeros(len(keys), bool), np.zeros(len(keys))
    known[used[there]] = words.counts[codes[there]] > 0
    logs[used[there]] = np.log10(words.alone(codes[there]))
    found, base = (np.bincount(text, values[tokens], len(sizes)) for values in (known, logs))
    return packed(np.concatenate([rows, sizes - 1, found.astype(np.int64), base.view(np.int64)]).view(np.uint64))


def pieces(docs: DataFrame, listed: Broadcast, shards: int) -> DataFrame:
    """The triples of ``docs`` as packed arrays, one row for each shard and ``chunk`` of texts, named by its first row.

    ``text`` has twice each triple's row, counted from ``base``, and one more
    if the text is held out; ``rare`` has the 64-bit keys of unlisted last
    words.  One row of each chunk has the ``counts`` of its texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = listed.value
        for docs, sizes, tokens, keys in keyed_texts(batches):
            shard, middle, first, last = triples_of(sizes, tokens, keys, words, shards)
            rows, held_out = docs.column("row").to_numpy(), docs.column("held_out").to_numpy(zero_copy_only=False)
            text = np.repeat((rows - rows.min()).astype(np.uint64) * np.uint64(2) + held_out, sizes)
            text = text.astype(np.min_scalar_type(int(text.max())))
            whole = keys[tokens[tokens != BEGIN]]
            order = np.argsort(_paired(shard, middle))
            shard, middle, first, last, text, whole = (x[order] for x in (shard, middle, first, last, text, whole))
            cuts = np.r_[0, np.flatnonzero(np.diff(shard)) + 1, len(shard)]
            found = []
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                starts = np.r_[0, np.flatnonzero(np.diff(middle[low:high])) + 1]
                heads, runs = middle[low:high][starts], np.diff(np.r_[starts, high - low]).astype(np.uint32)
                rare = whole[low:high][last[low:high] >= len(words.counts)]
                found.append((int(shard[low]), int(rows[0]), int(rows.min()), *map(packed, (
                    np.diff(heads, prepend=np.uint32(0)), runs, first[low:high], last[low:high], text[low:high], rare)),
                    None if low else text_counts(rows, sizes, tokens, keys, words)))
            types = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 7]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)],
                                             ["shard", "chunk", "base", "middle", "runs", "first", "last", "text", "rare", "counts"])

    return docs.mapInArrow(run, "shard int, chunk long, base long, middle binary, runs binary, first binary, last binary, text binary, "
                                "rare binary, counts binary")


def grams_of(piece: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Middle, first and last words of a piece, and its ``text`` numbers."""
    middle = np.repeat(unpacked(piece["middle"]).cumsum(dtype=np.uint32), unpacked(piece["runs"]))
    return middle, unpacked(piece["first"]), unpacked(piece["last"]), unpacked(piece["text"])


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct triples in order, with summed counts."""
    middle, first, last, counts = (np.concatenate(c) for c in zip(*parts, strict=True))
    tail = _paired(first, last)
    order = np.lexsort((tail, middle))
    new = np.flatnonzero(np.r_[True, (np.diff(tail[order]) != 0) | (np.diff(middle[order]) != 0)][:len(order)])
    kept = order[new]
    return middle[kept], first[kept], last[kept], np.add.reduceat(counts[order], new) if len(new) else counts


def _scored(piece: dict, trie: WordTrie, words: WordList) -> tuple[pa.RecordBatch, tuple[np.ndarray, ...]]:
    """Rows of a piece with their summed scores, packed; and row, key, chance and rest of each of its unlisted words."""
    middle, first, last, text = grams_of(piece)
    chance, rest = trie.chances(middle, first, last)
    rare = last >= len(words.counts)
    row = (text >> 1).astype(np.int64) + piece["base"]
    own, at = np.unique(row[~rare], return_inverse=True)
    scores = np.bincount(at, np.log10(chance[~rare]), len(own)).astype(np.float32)
    sums = {"chunk": piece["chunk"], "rows": packed(np.diff(own, prepend=0).view(np.uint64)), "scores": scores.tobytes(), "counts": piece["counts"]}
    return pa.RecordBatch.from_pylist([sums], SCORED), (row[rare], unpacked(piece["rare"]).view(np.int64), chance[rare], rest[rare])


def _by_bucket(parts: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """Unlisted words packed into one row for each bucket of keys."""
    found = [np.concatenate(c) for c in zip(*parts, strict=True)]
    bucket = found[1] % buckets
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return pa.RecordBatch.from_pylist(
        [{"bucket": i} | {k: packed(v[order[low:high]]) for k, v in zip(UNLISTED, found, strict=True)}
         for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if low < high], SCORED)


def shard_scores(docs: DataFrame, listed: Broadcast, shards: int, buckets: int) -> DataFrame:
    """What each shard adds to the scores of each ``chunk`` of ``docs``, under a trie of the texts not held out.

    The probability of an unlisted word is left open: it is ``chance`` plus
    ``rest`` times that of the word alone.  These words come packed, in rows
    of their own, by ``bucket`` of their keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = listed.value
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        unlisted, waiting = [], 0
        for _, shard in groupby(rows, itemgetter("shard")):
            with tempfile.SpooledTemporaryFile(HELD_BYTES) as held:
                parts, size, count = [], 0, 0
                for count, piece in enumerate(shard, 1):
                    pickle.dump(piece, held)
                    *grams, text = grams_of(piece)
                    learnt = text & 1 == 0
                    parts.append((*[g[learnt] for g in grams], np.ones(learnt.sum(), np.uint32)))
                    size += len(parts[-1][0])
                    if size > 2 * max(SHARD_WORDS, len(parts[0][0])):
                        parts = [_merged(parts)]
                        size = len(parts[0][0])
                grams = _merged(parts)
                trie = WordTrie(write_trie(*grams, words.alone) if len(grams[0]) else None, words.alone)
                del parts, grams
                held.seek(0)
                for _ in range(count):
                    sums, rare = _scored(pickle.load(held), trie, words)
                    yield sums
                    unlisted.append(rare)
                    waiting += len(rare[0])
                    if waiting > CHUNK_WORDS:
                        yield _by_bucket(unlisted, buckets)
                        unlisted, waiting = [], 0
        if waiting:
            yield _by_bucket(unlisted, buckets)

    return (pieces(docs, listed, shards).repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(run, "chunk long, rows binary, scores binary, counts binary, bucket long, row binary, key binary, chance binary, rest binary"))


def unlisted_sums(parts: DataFrame, words: DataFrame, total: float) -> DataFrame:
    """``row`` with what its unlisted words add to its known words and both scores.

    ``words`` has the training ``count`` of each such word by ``bucket`` and
    ``key``, and ``total`` is what counts are divided by.
    """

    def run(found: pa.Table, counts: pa.Table) -> pa.Table:
        row, key, chance, rest = (np.concatenate([np.zeros(0, "u8"), *map(unpacked, found[c].to_pylist())]) for c in UNLISTED)
        keys, order = counts["key"].to_numpy(), np.argsort(counts["key"].to_numpy())
        count = counts["count"].to_numpy()[order[np.searchsorted(keys, key.view(np.int64), sorter=order)]]
        alone = (count + SMOOTHING) / total
        rows, at = np.unique(row.view(np.int64), return_inverse=True)
        known, base, score = (np.bincount(at, v, len(rows)) for v in (
            count > 0, np.log10(alone), np.log10(chance.view(np.float64) + rest.view(np.float64) * alone)))
        return pa.table({"row": rows, "rare_known": known.astype(np.int64), "rare_base": base, "rare_score": score})

    summed = parts.groupBy("bucket").cogroup(words.groupBy("bucket")).applyInArrow(
        run, "row long, rare_known long, rare_base double, rare_score double")
    return summed.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("rare_known", "rare_base", "rare_score")])


def text_sums(parts: DataFrame) -> DataFrame:
    """``row`` with its ``score``, ``words``, ``known`` and ``base`` summed over all shards, unlisted words left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in batch.to_pylist())
        for _, chunk in groupby(found, itemgetter("chunk")):
            own, scores, totals = [], [], np.zeros((4, 0), np.int64)
            for part in chunk:
                own.append(unpacked(part["rows"]).view(np.int64).cumsum())
                scores.append(np.frombuffer(part["scores"], np.float32))
                if part["counts"] is not None:
                    totals = unpacked(part["counts"]).view(np.int64).reshape(4, -1)
            rows, at = np.unique(np.concatenate([*own, totals[0]]), return_inverse=True)
            at, of_totals = np.split(at, [len(at) - totals.shape[1]])
            sums = [np.bincount(of_totals, c, len(rows)) for c in (totals[1], totals[2], totals[3].view(np.float64))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.bincount(at, np.concatenate(scores), len(rows))),
                 pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2])], ["row", "score", "words", "known", "base"])

    summed = parts.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(run, "row long, score double, words long, known long, base double")
    return summed.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("score", "words", "known", "base")])


def score_documents(docs: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT) -> DataFrame:
    """Every row's token counts and log10 probabilities, under a model of the rows outside the held-out fold.

    A text's tokens are its words and one end.  Null texts are empty; repeated
    rows each get their row; without training texts all words are unseen.
    """
    spark = docs.sparkSession
    rows = with_row_key(docs.select("doc_id", "text"), "row").select(
        "row", F.col("doc_id").cast("long"), F.col("text").cast("binary"), (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"))
    words = stored(word_totals(rows.drop("doc_id")), "scored-words")
    texts = rows.where(~F.col("held_out")).count()
    n_words, distinct, all_distinct = (x or 0 for x in words.agg(F.sum("count"), F.count_if(F.col("count") > 0), F.count("*")).first())
    least = 0
    if all_distinct > LISTED_WORDS:
        least = words.agg(F.percentile_approx("total", 1 - LISTED_WORDS / all_distinct, 100_000)).first()[0]
    found = words.where(F.col("total") > least).select("key", "count").toArrow()
    listed = spark.sparkContext.broadcast(WordList.of(
        found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy(), texts, n_words, distinct))
    shards = (n_words + texts) // SHARD_WORDS + 1
    others = words.where(F.col("total") <= least)
    buckets = (others.agg(F.sum("total")).first()[0] or 0) // SHARD_WORDS + 1
    parts = stored(shard_scores(rows.drop("doc_id"), listed, shards, buckets), "shard-scores")

    total = listed.value.total
    rare = unlisted_sums(parts.where(F.col("bucket").isNotNull()).select("bucket", *UNLISTED),
                         others.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key", "count"), total)
    sums = text_sums(parts.where(F.col("bucket").isNull()).select("chunk", "rows", "scores", "counts"))
    return (rows.select("row", "doc_id", "held_out").join(sums, "row").join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(bool(texts))).alias("n_known"),
        F.lit(n_words + texts).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + math.log10((texts + SMOOTHING) / total)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))


def score_documents_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's log10 probability under the word trie, beside that of smoothed word counts."""
    return score_documents(read_table(spark, table_dir, "documents"))
