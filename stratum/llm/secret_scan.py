"""Find secrets in every version of every text, and scan each content only once.

Versions are addressed by the digest of their content. A ledger, kept as a table, says which rules
(by name and version) have seen which content and what they found. A run scans only contents
that some rule has not seen, appends to the ledger, and joins the findings to all versions
with that content. A new version of a rule has all contents scanned again, by that rule alone.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.workspace import shared_root
from .frames import written


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets if they, or the one group in it, have ``shortest`` characters.

    ``hint`` is found in every text with such a match, and in few others; it is the pattern if not given.
    """

    kind: str
    pattern: str
    shortest: int = 1
    hint: str | None = None
    version: int = 1

    @property
    def grouped(self) -> bool:
        return re.compile(self.pattern).groups > 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", 40, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.", 2),
    Rule("hosting_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
)
SPANS = "array<struct<rule:string,kind:string,start:bigint,end:bigint>>"
LEDGER = f"content string, rules array<string>, spans {SPANS}"


def spans_of(text: Column, rule: Rule) -> Column:
    r"""Where a rule finds secrets in a text, in code points, as an array of structs.

    Matches are the leftmost ones that don't overlap. Each is extracted with the text before it,
    so that its place follows from the lengths of what came earlier.
    """
    whole = F.lit(f"(?s)\\G(.*?)({rule.pattern})")
    part = lambda group: F.regexp_extract_all(text, whole, F.lit(group))
    told = F.arrays_zip(part(1).alias("gap"), part(2).alias("match"), part(3 if rule.grouped else 2).alias("value"))
    none = F.lit(None).cast("struct<start:bigint,end:bigint,size:int>")

    def step(before: Column, found: Column) -> Column:
        start = before["at"] + F.length(found["gap"])
        end = start + F.length(found["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.length(found["value"]).alias("size"))
        return F.struct(end.alias("at"), F.concat(before["spans"], F.array(span)).alias("spans"))

    began = F.struct(F.lit(0).cast("bigint").alias("at"), F.array_compact(F.array(none)).alias("spans"))
    found = F.filter(F.aggregate(told, began, step)["spans"], lambda s: s["size"] >= rule.shortest)
    named = F.transform(found, lambda s: F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.when(text.rlike(rule.hint or rule.pattern), named).otherwise(F.array().cast(SPANS)).cast(SPANS)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none if the folder holds no run yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    there = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(LEDGER).option("recursiveFileLookup", True).parquet(ledger) if there else spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, *, version_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in each version of a text: the id and ``secrets``, sorted by place.

    ``ledger`` is a folder that all executors share; runs add to it. NULL text counts as empty.
    Returns one row for each row of ``versions``: repeated rows and rows without an id too.
    """
    spark, names = versions.sparkSession, [r.name for r in rules]
    content = F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("content")
    run = uuid.uuid4().hex
    index = f"{ledger.rstrip('/')}-versions/{run}"
    versions.select(F.col(version_id).alias("version"), content).write.parquet(index)
    versions_now = spark.read.parquet(index)

    # Each content is read from one version, and only if a rule has yet to see it.
    known = read_ledger(spark, ledger).groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    wanted = F.array(*map(F.lit, names))
    due = versions_now.groupBy("content").agg(F.min("version").alias("version")).join(known, "content", "left")
    due = due.withColumn("due", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))).where("size(due) > 0")
    texts = versions.select(F.col(version_id).alias("version_"), F.coalesce(F.col(text), F.lit("")).alias("text_"), content.alias("content_"))
    read = texts.join(due, F.col("version_").eqNullSafe(F.col("version")) & (F.col("content_") == F.col("content")))
    spans = [F.when(F.array_contains("due", r.name), spans_of(F.col("text_"), r)).otherwise(F.array().cast(SPANS)) for r in rules]
    read.select("content", F.col("due").alias("rules"), F.concat(*spans).alias("spans")).write.parquet(f"{ledger.rstrip('/')}/{run}")

    # Only contents with findings go into the join; a version without any has none to look up.
    current = F.filter("spans", lambda s: F.array_contains(wanted, s["rule"]))
    place = F.expr("transform(spans, s -> struct(s.start, array_position(kinds, s.kind) AS nth, s.end, s.kind))")
    found = read_ledger(spark, ledger).select("content", current.alias("spans")).where("size(spans) > 0")
    found = found.groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    found = found.withColumn("kinds", F.array(*[F.lit(r.kind) for r in rules])).select("content", F.sort_array(place).alias("secrets"))
    # Written first: Spark can then share out the copies of one text among tasks, or broadcast the findings if few.
    found = written(found, "secrets-found")
    none = F.array().cast("array<struct<start:bigint,nth:bigint,end:bigint,kind:string>>")
    return versions_now.join(found, "content", "left").select(F.col("version").alias(version_id), F.coalesce("secrets", none).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of each document: counts by base rule, a digest of their places, and all places."""
    ledger = f"{shared_root(docs.sparkSession).rstrip('/')}/secrets-{uuid.uuid4().hex}"
    found = scan_versions(docs.select("doc_id", "text"), ledger)
    kinds = [r.kind for r in BASE_RULES]
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(told(base), 256).alias("base_sha256"), told(F.col("secrets")).alias("spans"))
