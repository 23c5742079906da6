"""Which URLs to crawl: rules first, boosted trees on the URL's form for the rest.

Everything is a DataFrame expression or a Spark ML stage. URLs that a rule
decides are the labelled ones; gradient-boosted trees learn from a bounded
sample of them and judge the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Host and path prefix of a rule, and its verdict. A rule holds for its host and all subdomains; the longest wins.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
         ("net/fr/", "block"))
FORM = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_share", "suffix_blocked"]
SAMPLE_ROWS = 20_000


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def rule_of(rules: Sequence[tuple[str, str]], value: int) -> Column:
    """The winning rule (value 0) or its verdict (value 1); null where none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule[0].partition("/")
        fits = F.concat(F.lit("."), "host").endswith(F.lit(f".{host}")) & F.col("path").startswith(F.lit(slash + path))
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def with_form(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features of the URL, apart from the suffix statistics."""
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return pages.withColumns({
        "length": size.cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "digit_ratio": F.when(size > 0, F.regexp_count(text, F.lit("[0-9]")) / size).otherwise(0.0),
        "entropy": F.when(size > 0, entropy).otherwise(0.0),
        "parameters": F.regexp_count(text, F.lit("[?&][^?&=#]+=")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url", page: str = "page_id",
               sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every URL: page id, ``host``, ``path``, ``rule`` (null where the trees decided) and ``verdict``.

    The trees learn from at most ``sample_rows`` URLs that rules decide, chosen
    by hash; suffix statistics (a suffix's share of all URLs, and how often rules
    block it) cover every row. Where the rules decide nothing, or all alike, there is
    nothing to learn: the rest gets that one verdict, or ``allow``.
    """
    parts = with_parts(pages.select(F.col(page), F.col(url).alias("url")), "url").withColumns(
        {"rule": rule_of(rules, 0), "_given": rule_of(rules, 1)})
    blocked = F.when(F.col("_given") == "block", 1.0).when(F.col("_given") == "allow", 0.0)
    formed = with_form(parts).withColumn("blocked", blocked)
    by_suffix = formed.groupBy("suffix").agg(F.count("*").alias("_rows"), F.count("blocked").alias("_labelled"),
                                             F.coalesce(F.sum("blocked"), F.lit(0.0)).alias("_blocked"))
    every = by_suffix.agg(F.sum("_rows"), F.sum("_labelled"), F.sum("_blocked")).first()
    rows, labelled, total = (x or 0 for x in every)
    out = [page, "host", "path", "rule"]
    if not 0 < total < labelled:
        rest = "block" if total else "allow"
        return parts.select(*out, F.coalesce("_given", F.lit(rest)).alias("verdict"))
    # A suffix with few labelled URLs is drawn towards the overall share.
    shares = by_suffix.select("suffix", (F.col("_rows") / rows).alias("suffix_share"),
                              ((F.col("_blocked") + 10 * total / labelled) / (F.col("_labelled") + 10)).alias("suffix_blocked"))
    known = formed.join(shares, "suffix")
    model = train_trees(known.filter("blocked is not null"), page, sample_rows)
    judged = model.transform(known)
    return judged.select(*out, F.coalesce("_given", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))


def train_trees(labelled: DataFrame, page: str, sample_rows: int = SAMPLE_ROWS) -> PipelineModel:
    """Boosted trees for the column ``blocked`` (0 or 1) from the features in ``FORM``.

    The hash of the page id comes first in the order of the sample, so that URLs of one form cannot fill it.
    """
    sample = labelled.orderBy(F.xxhash64(page), *FORM, "blocked").select("blocked", *FORM).limit(sample_rows)
    trees = GBTClassifier(labelCol="blocked", featuresCol="_form", maxIter=10, maxDepth=4, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FORM, outputCol="_form"), trees]).fit(sample)


def run_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
