"""Product quantization of integer vectors, exact to the last unit.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook.  Components become integers
first, so every distance, mean and tie is exact and any run on any cluster
gives the same codes.

Nearest entries are searched in the Walsh-Hadamard domain.  The transform of
a part padded with zeros to ``n`` values keeps squared distances, scaled by
``n``, and gathers most of a smooth part's energy in the coefficients of low
sequency (few sign changes).  Squared differences are summed in that order,
and an entry leaves the search once its sum exceeds the best full distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import read_table, stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Parts searched at a time, which bounds a task's memory.
BLOCK = 2048


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


@lru_cache
def walsh(n: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of order ``n``, a power of two, its rows in sequency order."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < n:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(axis=1))]


def transformed(parts: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of each row, padded with zeros to a power of two."""
    width = parts.shape[1]
    n = 1 << max(width - 1, 0).bit_length()
    return parts @ walsh(n)[:, :width].T


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of its nearest row of ``entries``, the lower one
    of equals, and their squared distance."""
    wanted, have = transformed(parts), transformed(entries)
    rows, n = len(parts), wanted.shape[1]
    first = min(2, n)
    sums = np.zeros((rows, len(entries)), np.int64)
    for k in range(first):
        sums += (wanted[:, k, None] - have[None, :, k]) ** 2
    # The entry that looks best so far gives the bound that the others must meet.
    guess = have[sums.argmin(axis=1)]
    bound = ((wanted - guess) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    total = sums[row, entry]
    for k in range(first, n):
        total += (wanted[row, k] - have[entry, k]) ** 2
        stays = total <= bound[row]
        if not stays.all():
            row, entry, total = row[stays], entry[stays], total[stays]
    # Pairs are in the order of rows, then entries, and every row has one left.
    starts = np.searchsorted(row, np.arange(rows))
    best = np.minimum.reduceat(total, starts)
    hits = np.flatnonzero(total == best[row])
    return entry[hits[np.searchsorted(row[hits], np.arange(rows))]], best // n


def _limit(width: int) -> int:
    """Largest component for which scaled distances fit 64 bits."""
    padded = 1 << max(width - 1, 0).bit_length()
    return int((2**62 / (padded * max(width, 1))) ** 0.5) // 2


def integer_parts(vectors: pa.Array, width: int, parts: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components as an array (vector, part, place), short vectors filled with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.zeros((len(vectors), parts * width), np.int64)
    limit = _limit(width)
    at = np.arange(parts * width)[None, :] < lengths[:, None]
    whole[at] = np.clip(np.floor(flat * scale), -limit, limit)
    return whole.reshape(len(vectors), parts, width)


class Codebooks:
    """Entries of each part position (``entries``: position, entry, place) and how vectors become parts."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries, self.scale = entries, scale

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        return integer_parts(vectors, self.entries.shape[2], len(self.entries), self.scale)

    def encode(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers (vector, part) and squared distances (vector, part)."""
        parts = self.parts_of(vectors)
        codes, errors = np.zeros(parts.shape[:2], np.int64), np.zeros(parts.shape[:2], np.int64)
        for start in range(0, len(parts), BLOCK):
            block = slice(start, start + BLOCK)
            for p, entries in enumerate(self.entries):
                codes[block, p], errors[block, p] = nearest(parts[block, p], entries)
        return codes, errors

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that entry numbers (vector, part) stand for, on the vectors' own scale."""
        found = self.entries[np.arange(len(self.entries)), codes]
        return found.reshape(len(codes), -1) / self.scale

    def digest(self) -> str:
        """SHA-256 of all components in order, as comma-joined decimal numbers."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def fit_codebooks(vectors: DataFrame, key: str, column: str, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks:
    """Codebooks fitted to all rows of ``vectors`` whose ``column`` is a finite vector.

    They start as the parts of the vectors with the smallest ``key`` (null keys last, ties by content),
    or of all vectors if there are fewer.  Each round assigns every part and replaces an entry by the
    floored mean of its parts; an entry without parts stays.  Tasks send one sum per entry and component,
    so the driver holds codebooks and nothing that grows with the rows.

    A part's width is the longest vector's length divided by ``parts``, rounded up; shorter vectors are
    filled with zeros.  Components so large that distances would not fit 64 bits count as the largest
    that do (65,536 for parts of 16 components).  Without any vector, the codebooks are empty.
    """
    kept = vectors.where(is_finite_vector(F.col(column))).select(F.col(key).alias("key"), F.col(column).alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = kept.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = first.column("vector").combine_chunks() if first.num_rows else pa.array([], pa.list_(pa.float32()))
    if isinstance(start, pa.ChunkedArray):
        start = pa.concat_arrays(start.chunks)
    books = Codebooks(integer_parts(start, width, parts, scale).transpose(1, 0, 2), scale)
    if not first.num_rows or not width:
        return books
    for _ in range(rounds):
        books = Codebooks(_replaced(kept, books), scale)
    return books


def _replaced(kept: DataFrame, books: Codebooks) -> np.ndarray:
    """All entries after one round: floored means of the parts assigned to them."""
    shape = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            vectors = batch.column(0)
            parts, (codes, _) = books.parts_of(vectors), books.encode(vectors)
            for p in range(shape[0]):
                np.add.at(total[p], codes[:, p], parts[:, p])
                count[p] += np.bincount(codes[:, p], minlength=shape[1])
        used = np.repeat(count.ravel() > 0, shape[2])
        yield pa.record_batch({"slot": np.flatnonzero(used), "total": total.ravel()[used],
                               "parts": np.repeat(count.ravel(), shape[2])[used]})

    per_task = kept.select("vector").mapInArrow(sums, "slot long, total long, parts long")
    means = per_task.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).toPandas()
    entries = books.entries.copy().ravel()
    entries[means["slot"].to_numpy()] = means["total"].to_numpy() // means["parts"].to_numpy()
    return entries.reshape(shape)


def encode_vectors(vectors: DataFrame, books: Codebooks, column: str, *keep: str) -> DataFrame:
    """Columns ``keep`` of all rows with a finite vector, their ``codes`` (one byte per part, or two above
    256 entries, the lower first) and ``error``, the squared distance to what the codes stand for in scaled units."""
    wide = np.dtype("u1" if books.entries.shape[1] <= 256 else "<u2")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = books.encode(batch.column(batch.num_columns - 1))
            texts = [row.tobytes() for row in codes.astype(wide)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.binary()), pa.array(errors.sum(axis=1))], [*keep, "codes", "error"])

    rows = vectors.where(is_finite_vector(F.col(column))).select(*keep, F.col(column).alias("_vector"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(code, f"{schema}, codes binary, error long")


def vector_codes_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Codes of all embeddings, each one's error and the summed error of its label.

    Rows whose vector is null or holds null or non-finite components are left out.  A sum too large
    for 64 bits is null."""
    vectors = read_table(spark, table_dir, "embeddings")
    books = fit_codebooks(vectors, "vec_id", "embedding")
    coded = stored(encode_vectors(vectors, books, "embedding", "vec_id", "label"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"))
