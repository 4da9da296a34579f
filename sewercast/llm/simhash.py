"""Near-duplicate documents by SimHash fingerprints in vantage-point shards.

A fingerprint has one bit per sign of the summed bits of a text's shingle
hashes.  A vantage-point tree, built from a bounded sample, deals all
distinct fingerprints into shards: each node sends those within a radius of
its vantage point one way and the others the other way.  By the triangle
inequality, a fingerprint farther out than the radius can only link to one
inside if it lies within the link distance of the boundary; those, and no
others, go both ways.  So every linked pair meets in a shard, and only
distinct branches are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import read_table, stored, text_rows, with_row_key, words_of
from sewercast.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHARD_SIZE = 2048
SAMPLE_SIZE = 50_000
WIDE_SHARD = 50_000
BLOCK = 1 << 16


def fingerprint(data: bytes | None, words_each: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a text; zero without words."""
    words = words_of(data)
    if not words:
        return 0
    count = max(1, len(words) - words_each + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        part = words[start:min(start + BLOCK, count) + words_each - 1]
        rows = zip(*[part[i:] for i in range(words_each)], strict=False) if len(words) >= words_each else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(row), SEED) for row in rows], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every text (null: no words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches):
            values = np.array([fingerprint(text, words_each) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


class VantageTree:
    """A tree of vantage points and radii whose leaves number the shards."""

    def __init__(self, sample: np.ndarray, leaf_size: float, distance: int = MAX_BITS, seed: int = SEED):
        self.distance, self.shards = distance, 0
        self.points: list[int] = []
        self.radii: list[int] = []
        self.children: list[tuple[int, int]] = []  # a node's number, or ~shard
        self.random = np.random.default_rng(seed)
        self.root = self._grow(np.unique(sample), leaf_size)

    def _leaf(self) -> int:
        self.shards += 1
        return ~(self.shards - 1)

    def _grow(self, points: np.ndarray, leaf_size: float) -> int:
        if len(points) <= max(leaf_size, 2):
            return self._leaf()
        best = None
        for vantage in self.random.choice(points, 8):
            apart = np.bitwise_count(points ^ vantage).astype(int)
            held = np.bincount(apart, minlength=65 + self.distance)
            inside = held.cumsum()
            for radius in range(int(np.quantile(apart, 0.25)), int(np.quantile(apart, 0.75)) + 1):
                doubled = inside[min(radius + self.distance, len(inside) - 1)] - inside[radius]
                largest = max(inside[radius] + doubled, len(points) - inside[radius])
                if best is None or (largest, doubled) < best[:2]:
                    best = (largest, doubled, int(vantage), radius, apart)
        largest, _, vantage, radius, apart = best
        if largest > 0.9 * len(points):  # too dense to part: such shards are split by equal bits instead
            return self._leaf()
        node = len(self.points)
        self.points.append(vantage)
        self.radii.append(radius)
        self.children.append((0, 0))
        self.children[node] = (self._grow(points[apart <= radius + self.distance], leaf_size),
                               self._grow(points[apart > radius], leaf_size))
        return node

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``points`` and the shards each belongs to."""
        rows, shards = [], []
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, here = todo.pop()
            if node < 0:
                rows.append(here)
                shards.append(np.full(len(here), ~node))
                continue
            apart = np.bitwise_count(points[here] ^ np.uint64(self.points[node]))
            near, far = self.children[node]
            todo += [(near, here[apart <= self.radii[node] + self.distance]), (far, here[apart > self.radii[node]])]
        return np.concatenate(rows), np.concatenate(shards)


def group_points(points: np.ndarray, distance: int) -> np.ndarray:
    """For each distinct point, the first member of its linked group (flood fill, no pair list)."""
    first = np.arange(len(points))
    rest = np.arange(len(points))
    while len(rest):
        root, frontier, rest = rest[0], [rest[0]], rest[1:]
        while frontier and len(rest):
            near = np.bitwise_count(points[rest] ^ points[frontier.pop()]) <= distance
            if near.any():
                first[rest[near]] = root
                frontier += rest[near].tolist()
                rest = rest[~near]
    return first


def fingerprint_links(distinct: DataFrame, distance: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Edges ``src``, ``dst`` that join all distinct fingerprints within ``distance`` bits.

    The edges span each group; pairs inside a group are not listed.  Shards
    that stay large because their fingerprints are alike are split again:
    two fingerprints at most ``distance`` bits apart agree on one of
    ``distance + 1`` interleaved sets of bits.
    """
    total = distinct.count()
    share = min(1.0, SAMPLE_SIZE / max(total, 1))
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.lit(1_000_003)) < int(share * 1_000_003) + 1)
    points = np.array([r[0] for r in sample.limit(2 * SAMPLE_SIZE).collect()], np.int64).view(np.uint64)
    tree = VantageTree(points, shard_size * share, distance)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, shards = tree.route(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(values[rows])], ["shard", "fingerprint"])

    placed = stored(distinct.select("fingerprint").mapInArrow(route, "shard long, fingerprint long"), "simhash-shards")
    wide = placed.groupBy("shard").count().where(F.col("count") > WIDE_SHARD).select("shard", F.lit(True).alias("wide"))
    masks = [sum(1 << b for b in range(k, 64, distance + 1)) for k in range(distance + 1)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    parts = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    keyed = placed.join(F.broadcast(wide), "shard", "left").select(
        "shard", "fingerprint", F.explode(F.when(F.col("wide"), parts).otherwise(F.array(F.lit(0).cast("long")))).alias("part"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(group["fingerprint"].to_numpy())
        first = group_points(values.view(np.uint64), distance)
        linked = np.flatnonzero(first != np.arange(len(values)))
        return pd.DataFrame({"src": values[linked], "dst": values[first[linked]]})

    return keyed.groupBy("shard", "part").applyInPandas(link, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, words_each: int = SHINGLE_WORDS, distance: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Texts link when their fingerprints differ in at most ``distance`` bits.
    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows and ids each keep their row; a null id counts as larger
    than any other.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, words_each), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    distinct = stored(distinct, "distinct-fingerprints")
    edges = fingerprint_links(distinct, distance)
    groups = connected_components(edges)
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = placed.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's fingerprint as hex digits and its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, table_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest id.

    Rows that share an id, or have none, are told apart by their texts alone.
    """
    rows = with_row_key(docs, "_row")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)
