"""Benchmark passages in training documents, by a positional inverted index.

Benchmark items are cut into windows of consecutive words.  The rarest term
of each window, by its count in the training documents, looks up the
window: the index holds that term's positions in all documents, each with
the words around it.  Shifted by the term's offset in the window, a position
gives the place where the whole window must lie, and the other terms are
intersected there.  A window with a term that no document has needs no
look-up at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import ascii_lower, read_table, stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20


def document_words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of digits, letters and non-ASCII characters; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a stored table, marked for broadcasting if its rows are small enough.

    Larger tables keep an ordinary join, so the result is the same either way.
    """
    size = df.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def benchmark_windows(benchmark: DataFrame, words_each: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` and ``phrase`` (word array) of every window; a shorter item is one window."""
    words = benchmark.select("item_id", document_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.lit(1), F.size("words") - words_each + 1)
    return words.select("item_id", "words", F.explode(F.sequence(F.lit(1), last)).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), words_each).alias("phrase")).distinct()


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       document_words(F.col("text")).alias("words"))


def window_matches(docs: DataFrame, windows: DataFrame, words_each: int = WINDOW_WORDS,
                   proximity: bool = False) -> DataFrame:
    """Places of windows in documents: ``doc_id``, ``text_key``, ``item_id``, ``start`` (from 0), ``length``, ``exact``.

    With ``proximity``, windows whose words all lie near their rarest term in
    another order are returned too, with ``exact`` false and the start that
    the rarest term implies.
    """
    windows = stored(windows.withColumn("window", F.monotonically_increasing_id()), "windows")
    terms = windows.select("window", F.posexplode("phrase").alias("offset", "word")).withColumn("term", F.xxhash64("word"))
    wanted = small_side(stored(terms.select("term").distinct(), "window-terms"))
    tokens = _documents(docs).select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term"))
    counts = tokens.join(wanted, "term").groupBy("term").count()
    rarest = (terms.join(counts, "term", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")).alias("rarest"))
              .where("rarest.count > 0").select("window", "rarest.offset", "rarest.term"))
    lookups = stored(rarest.join(windows, "window"), "window-lookups")
    anchors = small_side(stored(lookups.select("term").distinct(), "rarest-terms"))
    reach = words_each - 1
    first = F.greatest(F.col("position") - reach, F.lit(0))
    postings = stored(
        _documents(docs).select("doc_id", "text_key", "words", F.posexplode("words").alias("position", "word"))
        .withColumn("term", F.xxhash64("word")).join(anchors, "term")
        .select("term", "doc_id", "text_key", "position", first.alias("from"),
                F.slice("words", first + 1, F.lit(2 * reach + 1) - (first - (F.col("position") - reach))).alias("around")),
        "postings")
    start = F.col("position") - F.col("offset")
    there = F.when(start >= 0, F.slice("around", F.greatest(start - F.col("from") + 1, F.lit(1)), F.size("phrase")))
    placed = postings.join(small_side(lookups), "term").withColumn("exact", F.coalesce(there == F.col("phrase"), F.lit(False)))
    near = F.size(F.array_except("phrase", "around")) == 0
    return placed.where(F.col("exact") | near if proximity else F.col("exact")).select(
        "doc_id", "text_key", "item_id", start.alias("start"), F.size("phrase").alias("length"), "exact")


def contamination(docs: DataFrame, benchmark: DataFrame, words_each: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words inside found windows) and ``items``.

    ``items`` holds the sorted ids, as text, of the benchmark items found.
    Null texts have no words; rows that share id and text get equal results;
    items without an id count in ``n_hit`` only.  Either table may be empty.
    """
    from pyspark.sql import Window

    # A null id becomes a number, so that such rows find their matches again; the text's key tells them apart.
    matches = stored(window_matches(docs, benchmark_windows(benchmark, words_each), words_each)
                     .withColumn("doc_id", F.coalesce("doc_id", F.lit(-1))), "window-matches")
    key = ["doc_id", "text_key"]
    ends = matches.groupBy(*key, "start").agg((F.col("start") + F.max("length")).alias("end"))
    before = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = ends.withColumn("covered", covered).groupBy(*key).agg(F.sum("covered").alias("n_hit"))
    items = matches.groupBy(*key).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = hits.join(items, key).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_hit", "items")
    rows = _documents(docs).select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    same = (F.coalesce("doc_id", F.lit(-1)) == F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return rows.join(found, same, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_contamination_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's words inside benchmark windows, and a digest of the items they come from."""
    found = contamination(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; null and empty texts stay."""
    bad = contamination(docs, benchmark).where("n_hit > 0").select(
        F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_key").alias("_key"))
    same = (F.coalesce(docs["doc_id"], F.lit(-1)) == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    return docs.join(bad, same, "left_anti")
