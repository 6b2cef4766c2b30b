"""Questions and replies of conversations as inputs of a question-answering model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.text import encode_all
from sparkwright.sources import read_table

LENGTH = 384
START, SEPARATOR = "[CLS]", "[SEP]"
#: A run of letters and digits, or any other character that is not white space.
TOKEN = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}\p{IsWhite_Space}]"


def tokens(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def question_pairs(turns: DataFrame) -> DataFrame:
    """conv_id, turn, question and passage of each user turn that the assistant answers in the next turn.

    Turns with a null are left out, and equal pairs count once.
    """
    whole = turns.select("conv_id", F.col("turn").cast("long"), "role", "text").dropna()
    asked = whole.where("role = 'user'").select("conv_id", "turn", F.col("text").alias("question"))
    replies = whole.where("role = 'assistant'").select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("text").alias("passage"))
    return asked.join(replies, ["conv_id", "turn"]).distinct()


def question_inputs(pairs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pairs`` with their number of tokens, and ids and mask of the first ``length`` of them.

    A pair is [CLS], the question's tokens, [SEP], the passage's. Ids are 0 for padding, 1 and 2 for the
    two marks, and from 3 the rank of a token by falling count over all pairs.
    """
    split = pairs.withColumn("_question", tokens("question")).withColumn("_passage", tokens("passage"))
    # marks are not counted as tokens, so the ids of the two texts are put around them afterwards
    coded = encode_all(split.withColumn("_words", F.concat("_question", "_passage")), "_words", 3, length)
    asked = F.least(F.size("_question"), F.lit(length))
    ids = F.slice(F.concat(F.array(F.lit(1)), F.slice("ids", F.lit(1), asked), F.array(F.lit(2)), F.slice("ids", asked + 1, F.lit(length))), 1, length)
    n = F.size("_words") + 2
    mask = F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: (i <= n).cast("int"))
    padded = F.concat(ids, F.array_repeat(F.lit(0), F.lit(length) - F.size(ids)))
    return coded.select("conv_id", "turn", "question", "passage", n.alias("tokens"), padded.alias("input_ids"), mask.alias("input_mask"))


def conversation_question_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question with its reply as 384 token ids and a mask."""
    return question_inputs(question_pairs(read_table(spark, data_dir, "conversations")))


def best_span(scores: Column) -> Column:
    """first, last (positions from 0) and score of the run with the highest sum; on ties the earliest start, then end.

    One pass keeps the best run that ends at each position: it goes on while the sum before is not negative,
    for then no later start is better. Null for an empty array.
    """
    state = F.struct(
        F.lit(0).alias("at"), F.lit(0).alias("start"), F.lit(-1).alias("sum"),
        F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"), F.lit(None).cast("int").alias("score"))

    def add(s: Column, score: Column) -> Column:
        goes_on = (s["sum"] >= 0) & (s["at"] > 0)
        start, total = F.when(goes_on, s["start"]).otherwise(s["at"]), score + F.when(goes_on, s["sum"]).otherwise(0)
        better = s["score"].isNull() | (total > s["score"])
        return F.struct(
            (s["at"] + 1).alias("at"), start.alias("start"), total.alias("sum"), F.when(better, start).otherwise(s["first"]).alias("first"),
            F.when(better, s["at"]).otherwise(s["last"]).alias("last"), F.when(better, total).otherwise(s["score"]).alias("score"))

    return F.aggregate(scores, state, add, lambda s: F.struct(*[s[c].alias(c) for c in ("first", "last", "score")]))


def answer_spans(pairs: DataFrame) -> DataFrame:
    """The run of passage tokens that best answers each question.

    A token scores 2 if it begins with a letter or digit and is in the question too, else -1. Positions
    count from 0 at [CLS]. The answer joins the tokens by spaces, or by nothing if one of them is @.
    """
    split = pairs.withColumn("_question", tokens("question")).withColumn("_passage", tokens("passage"))
    shared = F.array_distinct(F.filter("_question", lambda t: t.rlike(r"^[\p{L}\p{Nd}]")))
    scored = split.withColumn("_shared", shared).withColumn(
        "_scores", F.transform("_passage", lambda t: F.when(F.array_contains(F.col("_shared"), t), 2).otherwise(-1)))
    found = scored.withColumn("_span", best_span(F.col("_scores")))
    first, last = F.col("_span.first"), F.col("_span.last")
    shift = F.size("_question") + 2
    answer = F.slice("_passage", first + 1, last - first + 1)
    joined = F.when(F.array_contains(answer, "@"), F.array_join(answer, "")).otherwise(F.array_join(answer, " "))
    return found.select(
        "conv_id", "turn", "question", "passage", F.coalesce(first + shift, F.lit(-1)).alias("start_token"),
        F.coalesce(last + shift, F.lit(-1)).alias("end_token"), F.col("_span.score").alias("score"), F.coalesce(joined, F.lit("")).alias("answer"))


def conversation_answer_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passage of each reply that best answers the user's question."""
    return answer_spans(question_pairs(read_table(spark, data_dir, "conversations")))
