"""Vector codes against plain Python integers."""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sewercast.llm.codes import Codebooks, encode_vectors, fit_codebooks, nearest, vector_codes_job


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and final entries by the definition, one number at a time."""
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in sorted(rows)]
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def assign(p):
        found = []
        for v in cut:
            far = [sum((a - b) ** 2 for a, b in zip(v[p], entry)) for entry in books[p]]
            found.append((far.index(min(far)), min(far)))
        return found

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v, (entry, _) in zip(cut, assign(p)):
                members.setdefault(entry, []).append(v[p])
            for entry, own in members.items():
                books[p][entry] = [sum(column) // len(own) for column in zip(*own)]
    last = [assign(p) for p in range(parts)]
    codes = {i: ("".join(f"{last[p][k][0]:02x}" for p in range(parts)), sum(last[p][k][1] for p in range(parts)))
             for k, (i, _) in enumerate(rows)}
    return codes, ",".join(str(x) for book in books for entry in book for x in entry)


def test_codes_equal_plain_integers(spark, tmp_path):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 12))
    rows = [(int(i), [float(np.float32(x)) for x in centres[i % 20] + rng.normal(size=12) * 0.05]) for i in range(400)]
    rows += [(1000 + i, rows[i][1]) for i in range(10)]
    odd = [(2000, None), (2001, [None] * 12), (2002, [math.nan] * 12), (2003, [math.inf] + [0.0] * 11)]
    table = spark.createDataFrame([(i, v, None if i % 7 == 0 else i % 3, "x") for i, v in rows + odd],
                                  "vec_id long, embedding array<float>, label int, codes string")
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in vector_codes_job(spark, str(tmp_path)).collect()}
    want, entries = plain_codes(rows)
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    assert {r.codebooks_sha256 for r in got.values()} == {hashlib.sha256(entries.encode()).hexdigest()}
    for label in (None, 0, 1, 2):
        own = [r for i, r in got.items() if (None if i % 7 == 0 else i % 3) == label]
        assert {r.label_error for r in own} == {sum(r.error for r in own)}


def test_elimination_keeps_the_lowest_of_equal_entries():
    rng = np.random.default_rng(1)
    for width in (1, 2, 3, 5, 16):
        parts, entries = rng.integers(-4, 5, (300, width)), rng.integers(-4, 5, (40, width))
        far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        got, error = nearest(parts, entries)
        assert (got == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()


def test_few_uneven_and_huge_vectors(spark):
    rows = [(None, [1.0, 2.0, 3.0]), (1, [0.5]), (1, []), (2, [1e30, -1e30, 0.0, 0.0, 5.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    books = fit_codebooks(table, "id", "v")
    assert books.entries.shape == (4, 4, 2)
    coded = encode_vectors(table, books, "v", "id")
    assert coded.count() == 4 and coded.agg(F.max("error")).first()[0] == 0
    restored = books.decode(books.encode(pa.array([[0.5]], pa.list_(pa.float32())))[0])
    assert restored.tolist() == [[0.5] + [0.0] * 7]


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "id long, v array<float>")
    books = fit_codebooks(table, "id", "v")
    assert isinstance(books, Codebooks) and encode_vectors(table, books, "v", "id").isEmpty()
