"""Judge page URLs: explicit rules first, a boosted-tree model of the URL's shape for the rest.

The model learns from the URLs that the rules decide. Its inputs are lexical:
lengths, path depth, digit share, character entropy of the host, parameter
counts and how often the host's last labels were blocked, counted over all URLs
that the rules decide. Everything is a DataFrame expression or MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.rows import fresh, saved
from sparkwright.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host, path, verdict); a rule holds for the host and its subdomains where the path starts with the rule's.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: The model is fitted on at most so many rule-labelled URLs, drawn by hash.
TRAINING_URLS = 20_000
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "host_labels", "hyphens", "digit_ratio",
    "host_entropy", "parameters", "has_fragment", "suffix_seen", "suffix_blocked",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): the host up to / ? # with A-Z lower-cased, the path up to ? or #; empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def rule_verdict(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for h, p, v in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        rule, verdict = F.when(fits, F.lit(h + p)).otherwise(rule), F.when(fits, F.lit(v)).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Shannon entropy in bits of the characters of a text; 0 when empty."""
    n = F.length(text)
    chars = F.array_distinct(F.split(text, ""))
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    bits = F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c)))
    return F.when(n > 0, bits).otherwise(0.0)


def _shape(url: Column, host: Column, path: Column) -> dict[str, Column]:
    u = F.coalesce(url, F.lit(""))
    return {
        "url_length": F.length(u), "host_length": F.length(host), "path_length": F.length(path),
        "depth": F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))),
        "host_labels": F.size(F.split(host, r"\.")),
        "hyphens": F.length(host) - F.length(F.replace(host, F.lit("-"), F.lit(""))),
        "digit_ratio": F.coalesce(F.try_divide(F.length(u) - F.length(F.translate(u, "0123456789", "")), F.length(u)), F.lit(0.0)),
        "host_entropy": _entropy(host),
        "parameters": F.length(u) - F.length(F.replace(u, F.lit("="), F.lit(""))),
        "has_fragment": F.instr(u, "#") > 0,
    }


def judge_urls(pages: DataFrame, rules=RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and block_score.

    block_score is the model's probability, null where a rule decides. Null or malformed URLs have an
    empty host and path and are judged by the model like any other. When the rules decide no URL, or all
    of them alike, there is nothing to learn: the rest get that one verdict (allow if there is none).
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = rule_verdict(F.col("host"), F.col("path"), rules)
    suffix = F.substring_index("host", ".", -2)
    urls = urls.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled"), suffix.alias("suffix"), *[
        c.cast("double").alias(k) for k, c in _shape(F.col("url"), F.col("host"), F.col("path")).items()])
    labelled = urls.where("ruled is not null").withColumn("label", (F.col("ruled") == "block").cast("double"))
    sample = saved(labelled.orderBy(F.xxhash64("page_id", "host", "path"), "page_id").limit(training_urls))
    kinds = [r["label"] for r in sample.select("label").distinct().collect()]
    out = ["page_id", "host", "path", "rule"]
    if len(kinds) < 2:
        rest = "block" if kinds == [1.0] else "allow"
        return urls.select(*out, F.coalesce("ruled", F.lit(rest)).alias("verdict"), F.lit(None).cast("double").alias("block_score"))
    suffixes = saved(labelled.groupBy("suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_seen"), ((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked")))
    known = lambda df: df.join(suffixes, "suffix", "left").na.fill({"suffix_seen": 0.0, "suffix_blocked": 0.5})
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    blocked = sample.agg(F.avg("label")).first()[0]
    even = F.when(F.col("label") == 1, 0.5 / blocked).otherwise(0.5 / (1 - blocked))  # both verdicts weigh the same
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7, featuresCol="features", labelCol="label", weightCol="even")
    # each URL is seen with and without what is known of its suffix, so the model can judge suffixes that no rule decides
    unknown = sample.withColumn("suffix", F.lit(None).cast("string"))
    model = trees.fit(saved(features.transform(known(sample.unionByName(unknown))).select("features", "label", even.alias("even")).coalesce(2)))
    scored = model.transform(features.transform(known(urls)))
    score = vector_to_array("probability")[1]
    judged = F.coalesce("ruled", F.when(score >= 0.5, "block").otherwise("allow"))
    return scored.select(*out, judged.alias("verdict"), F.when(F.col("ruled").isNull(), score).alias("block_score"))


def allowed_pages(pages: DataFrame, rules=RULES) -> DataFrame:
    """The rows of ``pages`` whose URL is allowed, with their own columns."""
    name = fresh(pages, "allowed_id")
    allowed = judge_urls(pages, rules).where("verdict = 'allow'").select(F.col("page_id").alias(name)).distinct()
    return pages.join(allowed, pages["page_id"].eqNullSafe(allowed[name]), "left_semi")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
