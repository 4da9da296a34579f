"""Language identification by which languages' usual n-grams a text holds.

Each language has a Bloom filter of the character trigrams that are common in
it.  The filters are bit-sliced: they lie side by side, one bit per language,
so one look at a trigram's few positions gives the set of all languages that
contain it.  A text's trigrams are counted per language, each count is
corrected for the filter's false positives, and the largest share decides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import fold_of, read_table, stored

# A trigram belongs to a language if it makes up at least this share of the language's trigrams.  A language
# therefore has at most 10,000 of them, whatever the corpus holds.
LEAST_SHARE = 1e-4
POSITIONS = 1 << 17
HASHES = 4
UNKNOWN = "und"
# Characters looked at, and trigrams counted, at a time.
SLICE = 1 << 20
FOLDS, HELD_OUT = 4, 2
LETTER, MARK = 1, 2


@lru_cache
def character_classes() -> np.ndarray:
    """``LETTER``, ``MARK`` (part of a word, but no letter) or 0 for each Unicode code point."""
    kinds = {"L": LETTER, "M": MARK}
    return np.fromiter((kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(0x110000)), np.uint8, 0x110000)


def trigrams(text: str) -> Iterator[tuple[np.ndarray, bool]]:
    """Trigrams of the lower-cased words with a space at either end, as numbers that no two share,
    and whether there were letters, for one slice of the text after another."""
    run = np.zeros(1, np.int64)
    for start in range(0, len(text), SLICE):
        piece = text[start:start + SLICE].lower() + (" " if start + SLICE >= len(text) else "")
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        kinds = character_classes()[codes]
        codes[kinds == 0] = 0
        # One space stands for all that lies between two words.
        before = np.concatenate([run[-1:], codes[:-1]])
        run = np.concatenate([run[-2:], codes[(codes != 0) | (before != 0)]])
        inside = run[1:-1] != 0
        yield ((run[:-2] << 42) | (run[1:-1] << 21) | run[2:])[inside], bool((kinds == LETTER).any())


def positions(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The places of each trigram in the filters."""
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    first, step = mixed >> np.uint64(40), (mixed >> np.uint64(8)) | np.uint64(1)
    for i in range(HASHES):
        yield ((first + np.uint64(i) * step) & np.uint64(POSITIONS - 1)).astype(np.int64)


class LanguageFilters:
    """Bit-sliced Bloom filters: ``bits`` has a row per position and a bit per language."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = list(grams)
        self.bits = np.zeros((POSITIONS, -(-len(grams) // 8)), np.uint8)
        filled = []
        for i, own in enumerate(grams.values()):
            places = np.unique(np.concatenate([*positions(own)]))
            self.bits[places, i // 8] |= 1 << (i % 8)
            filled.append(len(places) / POSITIONS)
        self.false_positives = np.array(filled) ** HASHES

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each trigram the bits of all languages that contain it."""
        places = positions(grams)
        found = self.bits[next(places)]
        for place in places:
            found &= self.bits[place]
        return found

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language whose trigrams a text holds most of, and its share against the runner-up's,
        from 0.5 for a tie to 1; ``und`` and 0 for a text without letters.

        If none of the trigrams belongs to a language, the first one stands in, with 0."""
        hits, total, letters = np.zeros(len(self.languages), np.int64), 0, False
        for grams, has_letters in trigrams(text or ""):
            letters |= has_letters
            total += len(grams)
            hits += np.unpackbits(self.containing(grams), axis=1, count=len(hits), bitorder="little").sum(axis=0, dtype=np.int64)
        if not letters or not self.languages:
            return UNKNOWN, 0.0
        shares = np.maximum((hits / total - self.false_positives) / (1 - self.false_positives), 0)
        best = int(shares.argmax())
        rival = np.delete(shares, best).max(initial=0)
        return self.languages[best], float(shares[best] / (shares[best] + rival)) if shares[best] else 0.0


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language, summed over as many texts as make up a slice."""
    held: dict[str, list[np.ndarray]] = {}
    size = 0

    def counts() -> Iterator[pa.RecordBatch]:
        for lang, grams in held.items():
            gram, count = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.record_batch({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "count": count})
        held.clear()

    for batch in batches:
        for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
            for grams, _ in trigrams(text):
                held.setdefault(lang, []).append(grams)
                size += len(grams)
                if size > 4 * SLICE:
                    yield from counts()
                    size = 0
    yield from counts()


def fit_languages(docs: DataFrame, least_share: float = LEAST_SHARE) -> LanguageFilters:
    """Filters learned from all rows of ``docs`` that have a ``text`` and a ``lang``.

    Languages are in the order of how many trigrams they have, the largest first.  The driver receives
    at most ``1 / least_share`` trigrams per language.  Without such rows, no language is learned."""
    rows = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = stored(rows.mapInArrow(_counted, "lang string, gram long, count long")
                    .groupBy("lang", "gram").agg(F.sum("count").alias("count")), "trigrams")
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    usual = counts.join(totals, "lang").where(F.col("count") >= F.col("total") * least_share).toPandas()
    order = usual.groupby("lang")["total"].first().reset_index().sort_values(["total", "lang"], ascending=[False, True])
    grams = dict(tuple(usual.groupby("lang")["gram"]))
    return LanguageFilters({lang: grams[lang].to_numpy() for lang in order["lang"]})


def identify_languages(docs: DataFrame, filters: LanguageFilters, *keep: str) -> DataFrame:
    """Columns ``keep`` of every document, its ``lang_pred`` and ``score``, as ``LanguageFilters.identify`` gives them."""
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [filters.identify(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], [*keep, "lang_pred", "score"])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(identified, f"{schema}, lang_pred string, score double")


def document_languages_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, table_dir, "documents")
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT
    filters = fit_languages(docs.where(~held_out))
    found = identify_languages(docs, filters, "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
