"""Relief classifier for narrated complaints, and permutation importance of its inputs.

The model is an MLlib pipeline fitted on the training 80% only (so the
vocabulary and IDF weights never see test text): counts of frequent words and
word pairs of each field, IDF weighting, and an L2-penalised logistic
regression. Null fields are skipped.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.columns import hash_unit
from sparkwright.functions.text import mask_amounts
from sparkwright.operators.evaluation import auc_table
from sparkwright.plans.complaints import relief
from sparkwright.session import work_dir
from sparkwright.sources import read_table

log = logging.getLogger(__name__)

INPUTS = ["product", "sub_product", "company", "narrative"]


def narrated(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "complaints").where(F.col("narrative").isNotNull())
    return df.select("complaint_id", *INPUTS, relief().alias("relief"))


def terms(*fields: Column) -> Column:
    """Words of two or more letters of each field, and pairs of neighbours within a field. Null fields are skipped."""
    def of(field: Column) -> Column:
        words = F.regexp_extract_all(F.lower(field), F.lit(r"(?U)(\w{2,})"))
        pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
        return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))

    return F.flatten(F.filter(F.array(*map(of, fields)), lambda found: found.isNotNull()))


def field(name: str) -> Column:
    return mask_amounts(F.col(name)) if name == "narrative" else F.col(name)


def relief_pipeline(vocab: int = 2000, reg: float = 0.3) -> Pipeline:
    return Pipeline(stages=[
        CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=vocab, minDF=2.0),
        IDF(inputCol="tf", outputCol="tfidf"),
        LogisticRegression(featuresCol="tfidf", labelCol="label", regParam=reg, maxIter=100),
    ])


def is_train(share: float = 0.8) -> Column:
    return hash_unit("relief-split", "complaint_id") < share


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(is_train()), df.where(~is_train())


def model_rows(df: DataFrame) -> DataFrame:
    return df.select("complaint_id", "relief", F.col("relief").cast("double").alias("label"), terms(*map(field, INPUTS)).alias("terms"))


def fit_relief_model(train: DataFrame) -> PipelineModel:
    return relief_pipeline().fit(model_rows(train))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(model_rows(df)).select("complaint_id", "relief", vector_to_array("probability")[1].alias("score"))


def complaint_relief_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relief probability for each held-out narrated complaint; scores and a metrics row are written."""
    train, test = split(narrated(spark, data_dir))
    model = fit_relief_model(train)
    path = work_dir(spark, "complaint_relief_model")
    score(model, test).write.mode("overwrite").parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    metrics = auc_table(scores, [], "relief", "score")
    metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    row = spark.read.parquet(f"{path}/metrics").first()
    log.info("relief model: %s test rows, ROC AUC %s", row["rows"], row["auc"])
    return scores


def field_parts(model: PipelineModel, df: DataFrame) -> DataFrame:
    """complaint_id, relief and what each input field adds to the log-odds.

    The model is linear in its terms and no term spans two fields, so the parts and the model's
    intercept sum to the log-odds of the whole complaint.
    """
    intercept = model.stages[-1].intercept
    out = df.select("complaint_id", "relief", *INPUTS)
    for name in INPUTS:
        others = [c for c in out.columns if c != name]
        scored = model.transform(out.select(*others, terms(field(name)).alias("terms")))
        out = scored.select(*others, (vector_to_array("rawPrediction")[1] - intercept).alias(name))
    return out


def permutation_importance(
    parts: DataFrame, key: str, label: str, features: list[str], reps: int = 100, seed: int = 31, rows_per_chunk: int = 100_000,
) -> DataFrame:
    """Per feature: baseline AUC, mean AUC over ``reps`` shuffles of that feature, and their difference.

    ``parts`` has what each feature adds to the score. Rows are dealt at random into chunks that fit one task;
    each chunk shuffles the feature among its own rows and compares positives with negatives there. Chunks count
    by their pairs. So the table is shuffled once, not once for each repetition.
    """
    total = sum((F.col(f) for f in features), F.lit(0.0))
    chunks = math.ceil(parts.count() / rows_per_chunk) or 1
    dealt = parts.select(key, F.col(label).alias("y"), *features, F.floor(hash_unit(seed, key) * chunks).cast("int").alias("chunk"))

    def shuffle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(key)
        rng = np.random.default_rng([seed, int(rows["chunk"].iloc[0])])
        positive, x = rows["y"].to_numpy() == 1, rows[features].to_numpy(float)
        pairs = int(positive.sum()) * int((~positive).sum())
        found = []
        for i in range(len(features) if pairs else 0):
            rest, areas = x.sum(axis=1) - x[:, i], []
            for _ in range(reps):
                scores = rest + rng.permutation(x[:, i])
                negatives = np.sort(scores[~positive])
                areas.append(sum(np.searchsorted(negatives, scores[positive], side).mean() for side in ("left", "right")) / 2 / len(negatives))
            found.append((features[i], float(np.mean(areas)), float(pairs)))
        return pd.DataFrame(found, columns=["feature", "auc", "pairs"])

    shuffled = dealt.groupBy("chunk").applyInPandas(shuffle, "feature string, auc double, pairs double")
    means = {r["feature"]: r["auc"] for r in shuffled.groupBy("feature").agg((F.sum(F.col("auc") * F.col("pairs")) / F.sum("pairs")).alias("auc")).collect()}
    base = auc_table(parts.select(label, total.alias("score")), [], label, "score").first()["auc"]
    found = [(f, base, means.get(f), None if base is None else base - means[f]) for f in features]
    return parts.sparkSession.createDataFrame(found, "feature string, baseline_auc double, permuted_auc double, importance double")


def complaint_relief_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the relief model's held-out AUC drops when each input column is shuffled."""
    train, test = split(narrated(spark, data_dir))
    parts = field_parts(fit_relief_model(train), test).checkpoint()
    return permutation_importance(parts, "complaint_id", "relief", INPUTS)
