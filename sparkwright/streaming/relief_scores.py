"""Relief scores of complaints as they arrive, from a model that is trained once and stored.

A complaint's score depends on the complaint and the model alone, so the stream
keeps no state: a batch scores its complaints and adds those that are not in the
table yet.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.complaint_model import INPUTS, fit_relief_model, is_train, narrated, score
from sparkwright.plans.complaints import relief
from sparkwright.session import work_dir
from sparkwright.sources.tables import SCHEMAS
from sparkwright.streaming.keyed_table import add_missing, all_rows, stream_path

SCHEMA = "complaint_id bigint, split string, relief int, score double"


def run_relief_scores(spark: SparkSession, source: str, model_path: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Score the narrated complaints of every file that has arrived and stop; the same checkpoint continues from there."""
    reader = spark.readStream.schema(SCHEMAS["complaints"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arrived = reader.parquet(stream_path(spark, source)).where("narrative is not null").select("complaint_id", *INPUTS, relief().alias("relief"))
    scored = score(PipelineModel.load(model_path), arrived)
    named = scored.select("complaint_id", F.when(is_train(), "train").otherwise("test").alias("split"), "relief", "score")
    query = (named.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(add_missing(table, "complaint_id", SCHEMA)).trigger(availableNow=True).start())
    query.awaitTermination()


def complaint_relief_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relief probability of every narrated complaint, scored as a stream with a stored model."""
    base = work_dir(spark, "relief_scores")
    fit_relief_model(narrated(spark, data_dir).where(is_train())).save(f"{base}/model")
    run_relief_scores(spark, os.path.join(data_dir, "complaints.parquet"), f"{base}/model", f"{base}/table", f"{base}/checkpoint")
    return all_rows(spark, f"{base}/table", SCHEMA)
