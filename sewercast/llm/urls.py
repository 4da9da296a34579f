"""URL verdicts from host and path rules, and from boosted trees where no rule fits.

The trees learn from the URLs that a rule decides, by lexical features only,
and judge the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import ascii_lower, read_table, stored

# Verdict, then host and start of the path.  The longest rule that fits wins.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
SUFFIX_PARTS = 5
SAMPLE_ROWS = 20_000
TREES = 20
DEPTH = 4
FEATURES = ["length", "host_labels", "depth", "digits", "entropy", "parameters", "hyphens", "suffix_share", "suffix_rows"]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return pages.withColumn("host", ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))).withColumn(
        "path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none fits."""
    names, verdicts = [], []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        names.append(F.when(fits, F.lit(rule)))
        verdicts.append(F.when(fits, F.lit(verdict)))
    return F.coalesce(*names), F.coalesce(*verdicts)


def with_lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` with the length, depth, digit share, character entropy and parameters of ``url``."""
    return pages.withColumn("url", F.coalesce("url", F.lit(""))).withColumns({
        "length": F.length("url").cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "depth": (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double"),
        "digits": F.length(F.regexp_replace("url", "[^0-9]", "")) / F.greatest(F.length("url"), F.lit(1)),
        "parameters": F.length(F.regexp_replace("url", "[^=&]", "")).cast("double"),
        "hyphens": F.length(F.regexp_replace("url", "[^-_%]", "")).cast("double"),
        "entropy": F.expr("""aggregate(
            transform(array_distinct(split(url, '')), c -> (length(url) - length(replace(url, c, ''))) / greatest(length(url), 1)),
            0D, (total, share) -> total - if(share > 0, share * log2(share), 0D))"""),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The trees are fitted on at most ``SAMPLE_ROWS`` URLs that a rule decides.
    Where the rules decide none, or all the same way, other URLs get the
    commonest verdict, or else are allowed.  Repeated rows each get their row.
    """
    rule, verdict = fitting_rule(rules)
    ruled = with_host_and_path(pages.select("page_id", "url")).withColumns({"rule": rule, "ruled": verdict})
    sample = stored(with_lexical_features(ruled.where(F.col("ruled").isNotNull()).orderBy(F.xxhash64("url"), "url").limit(SAMPLE_ROWS))
                    .withColumns({"label": (F.col("ruled") == "allow").cast("double"),
                                  "part": F.pmod(F.xxhash64("host"), F.lit(SUFFIX_PARTS))}), "url-sample")
    blocked, allowed = sample.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not blocked or not allowed:
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit("block" if blocked else "allow")).alias("verdict"))
    # One row for each suffix in the sample, so never more than its rows.
    by_part = stored(sample.groupBy("suffix", "part").agg(F.sum("label").alias("own_allowed"), F.count("*").alias("own_rows")), "url-suffixes")
    suffixes = by_part.groupBy("suffix").agg(F.sum("own_allowed").alias("allowed"), F.sum("own_rows").alias("rows"))

    def assembled(rows: DataFrame) -> DataFrame:
        """Features of ``rows``; a sampled row learns its suffix's share from other hosts only, never from its own label."""
        known = rows.join(F.broadcast(suffixes), "suffix", "left").fillna({"allowed": 0.0, "rows": 0})
        if "part" in rows.columns:
            known = known.join(F.broadcast(by_part), ["suffix", "part"])
        else:
            known = known.withColumns({"own_allowed": F.lit(0.0), "own_rows": F.lit(0)})
        others = F.col("rows") - F.col("own_rows")
        known = known.withColumns({"suffix_share": (F.col("allowed") - F.col("own_allowed") + 1) / (others + 2),
                                   "suffix_rows": F.log1p(others)})
        return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(known)

    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(assembled(sample).select("features", "label"))
    judged = model.transform(assembled(with_lexical_features(ruled.where(F.col("ruled").isNull())))).select(
        "page_id", "host", "path", "rule", F.when(F.col("prediction") == 1, "allow").otherwise("block").alias("verdict"))
    decided = ruled.where(F.col("ruled").isNotNull()).select("page_id", "host", "path", "rule", F.col("ruled").alias("verdict"))
    return reduce(DataFrame.union, [decided, judged])


def url_verdicts_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, table_dir, "pages"))
