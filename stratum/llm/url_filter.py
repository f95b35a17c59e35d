"""Judge URLs by rules on host and path, and by their looks where no rule fits.

The URLs that rules decide train gradient-boosted trees on what the text of a URL shows: its
length, depth, digits, entropy and parameters, and how often URLs with its suffix are blocked.
The trees judge the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import lowest, written

FEATURES = ("length", "host_length", "depth", "labels", "digit_ratio", "host_digit_ratio", "entropy", "hyphens", "parameters", "query_length", "suffix_blocked", "suffix_seen")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host and all its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path``; both empty without ``://``."""
    whole = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(whole, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(whole, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def rule_for(rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``, or NULL.

    Rules become part of the query, which suits lists of up to some hundreds.
    """
    fits = []
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host, r.path), reverse=True):
        on_host = (F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")
        fits.append(F.when(on_host & F.col("path").startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add what a URL's text shows, and its ``suffix`` (the host's last label). Every value is defined for every text."""
    whole = F.coalesce(F.col(url), F.lit(""))
    without = lambda text, signs: F.length(F.regexp_replace(text, signs, ""))
    count = lambda text, signs: F.length(text) - without(text, signs)
    ratio = lambda part, text: part / F.greatest(F.length(text), F.lit(1))
    share = lambda sign: (F.length(whole) - F.length(F.replace(whole, sign, F.lit("")))) / F.length(whole)
    entropy = F.aggregate(F.array_distinct(F.split(whole, "")), F.lit(0.0), lambda a, c: a - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    query = F.regexp_extract(whole, r"\?([^#]*)", 1)
    return pages.withColumns({
        "length": F.length(whole), "host_length": F.length("host"), "depth": count(F.col("path"), "/"), "labels": count(F.col("host"), r"\."),
        "digit_ratio": ratio(count(whole, "[0-9]"), whole), "host_digit_ratio": ratio(count(F.col("host"), "[0-9]"), F.col("host")),
        "entropy": F.when(F.length(whole) > 0, entropy).otherwise(0.0), "hyphens": count(F.col("host"), "-"),
        "parameters": count(query, "="), "query_length": F.length(query), "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, *, page_id: str = "page_id", url: str = "url", train_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """The verdict on each URL: ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict`` and ``block_score``.

    The trees learn from at most ``train_rows`` distinct URLs that a rule decides, chosen by hash.
    ``block_score`` is their probability of "block" (NULL where a rule decides). If all rules that
    fit say the same, so do the trees; if no rule fits any URL, all are allowed. Every row is
    judged, rows with a NULL URL too, and equal URLs are judged alike.
    """
    rows = with_parts(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))).withColumn("fit", rule_for(rules))
    rows = lexical_features(rows)
    blocked = (F.col("fit.verdict") == "block").cast("double")
    labelled = rows.where("fit IS NOT NULL").withColumn("label", blocked)
    suffixes = labelled.groupBy("suffix").agg(((F.sum("label") + 0.5) / (F.count("label") + 1)).alias("suffix_blocked"), F.log1p(F.count("label")).alias("suffix_seen"))
    suffixes = written(suffixes, "url-suffixes").withColumnRenamed("suffix", "known_suffix")

    def complete(df: DataFrame) -> DataFrame:
        joined = df.join(suffixes, F.col("suffix") == F.col("known_suffix"), "left")
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined.fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0}))

    distinct = labelled.dropDuplicates(["url"])
    sample = lowest(distinct, train_rows, distinct.count(), F.xxhash64("url", F.lit(seed)), "url")
    sample = written(complete(sample).select("features", "label").coalesce(1), "url-sample")
    labels = [r[0] for r in sample.select("label").distinct().collect()]
    if len(labels) == 2:
        trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=seed, checkpointInterval=-1).fit(sample)
        judged = trees.transform(complete(rows)).withColumn("block_score", vector_to_array("probability")[1])
    else:
        judged = rows.withColumn("block_score", F.lit(labels[0] if labels else 0.0))
    verdict = F.coalesce("fit.verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    score = F.when(F.col("fit").isNull(), F.col("block_score"))
    return judged.select(F.col("page_id").alias(page_id), "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), score.alias("block_score"))

