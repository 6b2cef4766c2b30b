"""Product topics of complaint narratives, sentence by sentence, with and without regard to negation.

Sentences, topics and labels are all made inside the narrative's own row, so
nothing is shuffled before the final counts per product.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.columns import safe_div
from sparkwright.session import work_dir
from sparkwright.sources import read_table

LABELERS = ("keyword", "negation_aware")


def clean_sentences(text: Column) -> Column:
    """The non-empty sentences of a text.

    A sentence ends at a line break, and after . ! or ? before white space. "and/or" becomes "or", repeated
    punctuation and white space become one.
    """
    def clean(s: Column) -> Column:
        s = F.regexp_replace(s, "(?i)and/or", "or")
        s = F.regexp_replace(s, r"([.,!?])\1+", "$1")
        return F.trim(F.regexp_replace(s, r"[ \t]+", " "))

    return F.filter(F.transform(F.split(text, r"[\r\n]|(?<=[.!?])(?=[ \t])"), clean), lambda s: s != "")


def product_keywords(complaints: DataFrame) -> dict[str, list[str]]:
    """The words of four or more letters a-z of each distinct product."""
    products = [r["product"] for r in complaints.select("product").where("product is not null").distinct().collect()]  # a short fixed list
    return {p: sorted(set(re.findall("[a-z]{4,}", p.lower()))) for p in sorted(products)}


def topic_sentences(narrated: DataFrame, keywords: dict[str, list[str]]) -> DataFrame:
    """``narrated`` with ``sentences``: array of (sentence, negated, topics)."""
    def judge(sentence: Column) -> Column:
        low = F.lower(sentence)
        topics = [F.when(F.greatest(*[low.contains(w) for w in [*words, words[0]]]), F.lit(p)) for p, words in keywords.items() if words]
        found = F.array_compact(F.array(*topics)) if topics else F.array().cast("array<string>")
        return F.struct(sentence.alias("sentence"), (low.contains("no") | low.contains("n't")).alias("negated"), found.alias("topics"))

    return narrated.withColumn("sentences", F.transform(clean_sentences(F.col("narrative")), judge))


def _narrated(spark: SparkSession, data_dir: str) -> DataFrame:
    complaints = read_table(spark, data_dir, "complaints")
    return topic_sentences(complaints.where("narrative is not null").select("complaint_id", "product", "narrative"), product_keywords(complaints))


def complaint_sentence_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence of every narrative with the products it mentions and whether it is negated."""
    rows = _narrated(spark, data_dir).select("complaint_id", F.posexplode("sentences").alias("at", "s"))
    return rows.select("complaint_id", (F.col("at") + 1).alias("position"), "s.sentence", "s.negated", "s.topics")


def labeler_f1(labelled: DataFrame, products: DataFrame) -> DataFrame:
    """F1 per product of each labeler. ``labelled`` has product and an array of products per labeler."""
    seen = F.array_union(F.array_union(*LABELERS), F.array("product"))
    rows = labelled.withColumn("label", F.explode(seen))
    own = F.col("product") == F.col("label")
    counts = [F.count_if(own).alias("complaints")]
    for name in LABELERS:
        has = F.array_contains(name, F.col("label"))
        counts += [F.count_if(has).alias(f"_{name}"), F.count_if(has & own).alias(f"_{name}_right")]
    counted = rows.groupBy("label").agg(*counts).withColumnRenamed("label", "product")
    # 2 tp + fp + fn is what the labeler found plus what there is
    f1 = [F.coalesce(safe_div(2.0 * F.col(f"_{n}_right"), F.col(f"_{n}") + F.col("complaints")), F.lit(0.0)).alias(f"f1_{n}") for n in LABELERS]
    return products.join(counted, "product", "left").select("product", F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints"), *f1)


def complaint_labeler_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well two rule-based labelers find each complaint's product; the second ignores negated sentences.

    Every complaint's labels are written below the work folder.
    """
    topics = lambda s: F.array_distinct(F.flatten(F.transform(s, lambda x: x["topics"])))
    labelled = _narrated(spark, data_dir).select(
        "complaint_id", "product", topics(F.col("sentences")).alias("keyword"),
        topics(F.filter("sentences", lambda s: ~s["negated"])).alias("negation_aware"))
    path = work_dir(spark, "complaint_labels")
    labelled.write.parquet(path)
    return labeler_f1(spark.read.parquet(path), read_table(spark, data_dir, "complaints").select("product").distinct())
