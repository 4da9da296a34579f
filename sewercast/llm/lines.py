"""Dropping lines that recur across documents, found as log templates.

Lines descend a tree of fixed depth: first by their number of tokens, then by
their leading tokens, where any token with a digit counts as a variable
field.  In a leaf, a line joins the most similar template if enough of its
tokens agree, and the template's differing tokens become variable fields too.
Lines that differ must have several constant tokens in common; table rows and
short formulas have not, and recur only as exact copies.
A template that several documents share stays in the document with the
smallest id and is dropped from the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import read_table, stored, text_rows, with_row_key

MIN_TOKENS = 5
LEADING_TOKENS = 4
SIMILARITY = 0.8
CONSTANT_TOKENS = 5  # that different lines of one template share at least
LEAF_LINES = 5_000
VARIABLE = re.compile(rb"\S*[0-9]\S*")
FIELD = b"<*>"


def line_keys(data: bytes | None, min_tokens: int, leading: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Number, leaf, hash and token codes of each line with enough tokens.

    A code is one byte per token, 0 for a variable field.  Codes only weigh
    how similar two lines are; equality goes by the hash.  A line with few
    constant tokens is a leaf of its own, which only its exact copies share.
    """
    for number, line in enumerate((data or b"").split(b"\n")):
        tokens = VARIABLE.sub(FIELD, line).split()
        if len(tokens) >= min_tokens:
            if len(tokens) - tokens.count(FIELD) < CONSTANT_TOKENS:
                exact = xxhash.xxh64_intdigest(b" ".join(line.split()), 1)  # seeded: no other leaf has this hash
                yield number, exact, exact, b""
                continue
            leaf = xxhash.xxh64_intdigest(b" ".join([str(len(tokens)).encode(), *tokens[:leading]]))
            codes = bytes([0 if t == FIELD else crc32(t) % 255 + 1 for t in tokens])
            yield number, leaf, xxhash.xxh64_intdigest(b" ".join(tokens)), codes


def line_table(docs: DataFrame, min_tokens: int = MIN_TOKENS, leading: int = LEADING_TOKENS, key: str = "doc_id") -> DataFrame:
    """The lines of each text with enough tokens; ``doc`` is the row's number in the column ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches):
            rows = [(doc, *key) for doc, text in zip(batch.column(0).to_pylist(), texts, strict=True)
                    for key in line_keys(text, min_tokens, leading)]
            if rows:
                doc, number, leaf, line, codes = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(number, pa.int32()),
                     *[pa.array(np.array(c, np.uint64).view(np.int64)) for c in (leaf, line)], pa.array(codes)],
                    ["doc", "number", "leaf", "line", "codes"])

    return docs.select(F.col(key).cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc long, number int, leaf long, line long, codes binary")


def match_templates(codes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The template number of each line of one leaf, and the templates' codes."""
    templates = np.empty_like(codes)
    count, chosen = 0, np.empty(len(codes), int)
    for i, line in enumerate(codes):
        if count:
            same = templates[:count] == line
            alike = np.where((same & (line > 0)).sum(axis=1) >= CONSTANT_TOKENS, same.mean(axis=1), -1)
            best = int(alike.argmax())
            if alike[best] >= similarity:
                templates[best][templates[best] != line] = 0
                chosen[i] = best
                continue
        templates[count] = line
        chosen[i] = count
        count += 1
    return chosen, templates[:count]


def _templates(lines: DataFrame, groups: int, similarity: float) -> DataFrame:
    """``lines`` (leaf, part, line, codes, first, last) with the template each belongs to."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["leaf", "part", "first", "line"], ignore_index=True)
        starts = np.flatnonzero(np.r_[True, (rows[["leaf", "part"]].diff().iloc[1:] != 0).any(axis=1)])
        template, pattern = rows["line"].to_numpy().copy(), rows["codes"].to_numpy(object).copy()
        for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
            if end - start > 1:
                codes = np.frombuffer(b"".join(rows["codes"][start:end]), np.uint8).reshape(end - start, -1)
                chosen, found = match_templates(codes, similarity)
                _, lead = np.unique(chosen, return_index=True)
                template[start:end] = template[start:end][lead[chosen]]
                pattern[start:end] = np.array([*[row.tobytes() for row in found], None], object)[chosen]
        return rows.assign(template=template, codes=pattern)[["leaf", "line", "template", "codes", "first", "last"]]

    bucket = F.pmod(F.xxhash64("leaf", "part"), F.lit(groups))
    return lines.groupBy(bucket.alias("bucket")).applyInPandas(
        lambda rows: run(rows), "leaf long, line long, template long, codes binary, first long, last long")


def recurring_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``leaf``, ``line`` and ``first``, the smallest document of its template, for lines that recur.

    Equal lines are merged before anything else, so a line that many
    documents share costs one row.  Leaves with many different lines are
    parsed in parts, and the parts' templates are then matched again.
    """
    distinct = stored(lines.groupBy("leaf", "line", "codes").agg(F.min("doc").alias("first"), F.max("doc").alias("last")),
                      "distinct-lines")
    leaves = (distinct.groupBy("leaf").agg(F.count("*").alias("lines"), F.min("first").alias("low"), F.max("last").alias("high"))
              .where("low < high").select("leaf", "lines"))
    shared = stored(distinct.join(leaves, "leaf").withColumn(
        "part", F.pmod("line", F.ceil(F.col("lines") / LEAF_LINES))), "shared-leaves")
    groups = max(1, shared.where("lines > 1").count() // LEAF_LINES)
    parsed = stored(_templates(shared.where("lines > 1").select("leaf", "part", "line", "codes", "first", "last"),
                               groups, similarity), "line-templates")
    wide = shared.where(F.col("lines") > LEAF_LINES).select("leaf").distinct()
    heads = (parsed.join(wide, "leaf", "left_semi").groupBy("leaf", F.col("template").alias("line"), "codes")
             .agg(F.min("first").alias("first"), F.max("last").alias("last")).withColumn("part", F.lit(0)))
    merged = _templates(heads.select("leaf", "part", "line", "codes", "first", "last"), groups, similarity).select(
        "leaf", F.col("line").alias("template"), F.col("template").alias("merged"))
    named = parsed.join(merged, ["leaf", "template"], "left").select(
        "leaf", "line", F.coalesce("merged", "template").alias("template"), "first", "last")
    spans = named.groupBy("leaf", "template").agg(F.min("first").alias("low"), F.max("last").alias("high")).where("low < high")
    found = named.join(spans, ["leaf", "template"]).select("leaf", "line", F.col("low").alias("first"))
    alone = shared.where("lines = 1").select("leaf", "line", "first")
    return found.union(alone)


def drop_recurring_lines(docs: DataFrame, min_tokens: int = MIN_TOKENS, leading: int = LEADING_TOKENS,
                         similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with recurring lines cut from ``text``, and the array ``dropped_lines`` of their numbers from 0.

    Every row stays, even if no line of it does.  Lines with fewer than
    ``min_tokens`` tokens stay.  Repeats inside one document are no
    recurrence across documents.  Each row is a document of its own, also if
    it shares its id with others or has none.  Null texts stay null.  A column
    that is already called ``dropped_lines`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "dropped_lines"]
    rows = with_row_key(docs.select(*[F.col(f"`{c}`") for c in kept]), "_doc")
    lines = stored(line_table(rows, min_tokens, leading, "_doc"), "lines")
    drops = (lines.join(recurring_lines(lines, similarity), ["leaf", "line"]).where(F.col("doc") != F.col("first"))
             .groupBy("doc").agg(F.sort_array(F.collect_set("number")).alias("dropped_lines")))

    @F.pandas_udf("string")
    def without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        def cut(text: str | None, dropped: np.ndarray | None) -> str | None:
            if text is None or dropped is None or not len(dropped):
                return text
            gone = set(dropped.tolist())
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

        return pd.Series([cut(t, n) for t, n in zip(texts, numbers, strict=True)], dtype=object)

    drops = drops.withColumnRenamed("doc", "_doc")
    joined = rows.join(drops, "_doc", "left").drop("_doc")
    return joined.withColumn("text", without("text", "dropped_lines")).withColumn(
        "dropped_lines", F.coalesce("dropped_lines", F.array().cast("array<int>")))


def drop_recurring_lines_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier document has too."""
    return drop_recurring_lines(read_table(spark, table_dir, "documents")).select("doc_id", "text", "dropped_lines")
