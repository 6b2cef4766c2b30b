"""Word vectors learnt from complaint texts, and a vector for every complaint."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.columns import hash_unit
from sparkwright.functions.text import word_tokens
from sparkwright.operators.pooling import mean_word_vectors
from sparkwright.plans.complaints import text_prepare
from sparkwright.session import work_dir
from sparkwright.sources import read_table

WIDTH = 100
LEAST_COUNT = 5
#: Texts per part of the training, which averages the vectors of its parts after each pass.
TEXTS_PER_PART = 20_000


def learn_word_vectors(docs: DataFrame, tokens_col: str) -> DataFrame:
    """word and vector of each token that occurs at least ``LEAST_COUNT`` times, learnt from its neighbours (skip-gram)."""
    counts = docs.select(F.explode(tokens_col).alias("word")).groupBy("word").count()
    if counts.where(F.col("count") >= LEAST_COUNT).isEmpty():
        return docs.sparkSession.createDataFrame([], "word string, vector array<double>")
    parts = math.ceil(docs.count() / TEXTS_PER_PART)
    model = Word2Vec(vectorSize=WIDTH, minCount=LEAST_COUNT, numPartitions=parts, maxIter=3, seed=61, inputCol=tokens_col, outputCol="v").fit(docs)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def text_vectors(prepared: DataFrame) -> DataFrame:
    """complaint_id, split, tokens, known and the mean word vector of each prepared text.

    Word vectors come from the train texts alone and are written, one row per word, below the work folder.
    """
    spark = prepared.sparkSession
    split = F.when(hash_unit(59, "complaint_id") < 0.8, "train").otherwise("test")
    docs = prepared.select("complaint_id", split.alias("split"), word_tokens(F.col("text")).alias("words"))
    path = work_dir(spark, "word_vectors")
    learn_word_vectors(docs.where("split = 'train'"), "words").write.parquet(path)
    known = spark.read.parquet(path).orderBy("word").toPandas()
    vectors = np.stack(known["vector"]) if len(known) else np.zeros((0, WIDTH))
    return mean_word_vectors(docs, "words", known["word"].tolist(), vectors).drop("words")


def complaint_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector of 100 numbers for every narrated complaint."""
    return text_vectors(text_prepare(read_table(spark, data_dir, "complaints")))
