"""Consumer complaints: profiles, relief labels, model text, TF-IDF and word-id sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.text import mask_amounts, word_tokens
from sparkwright.operators.profiling import equal_width_bins, missing_profile, value_counts
from sparkwright.operators.sampling import sample_per_group
from sparkwright.operators.text import encode_sequences, frequency_vocabulary, tfidf, with_bigrams
from sparkwright.sources import read_table

# Company responses that count as relief for the complainant.
RELIEF_RESPONSES = ("Closed with monetary relief", "Closed with non-monetary relief")


def relief(c=None):
    c = F.col("company_response") if c is None else c
    return F.when(c.isin(*RELIEF_RESPONSES), F.lit(1)).otherwise(F.lit(0)).cast("int")


def product_counts(complaints: DataFrame) -> DataFrame:
    vc = value_counts(complaints, "product", extra=[F.avg(relief()).alias("relief_rate")])
    return vc.select("product", F.col("count").alias("complaints"), "share", "relief_rate")


def company_relief_crosstab(complaints: DataFrame, k: int = 20) -> DataFrame:
    """Relief 0/1 counts for the k companies with most complaints (absent cells stay null)."""
    top = (
        complaints.groupBy("company").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("company").asc()).limit(k).select("company")
    )
    # At most k rows.
    rows = complaints.join(F.broadcast(top), "company", "left_semi").withColumn("relief", relief())
    pivot = rows.groupBy("company").pivot("relief", [0, 1]).count()
    return pivot.select("company", F.col("0").alias("relief_0"), F.col("1").alias("relief_1"))


def narrative_lengths(complaints: DataFrame, bins: int = 20) -> DataFrame:
    words = F.size(F.filter(F.split(F.trim(F.col("narrative")), " "), lambda w: w != ""))
    counted = complaints.where(F.col("narrative").isNotNull()).select(words.cast("double").alias("words"))
    return equal_width_bins(counted, "words", bins)


def text_prepare(complaints: DataFrame) -> DataFrame:
    """Model text of narrated complaints: fields joined by spaces, amounts masked, nulls skipped."""
    narrated = complaints.where(F.col("narrative").isNotNull())
    text = F.concat_ws(" ", "product", "sub_product", "company", mask_amounts(F.col("narrative")))
    return narrated.select("complaint_id", text.alias("text"), relief().alias("relief"))


def tfidf_terms(prepared: DataFrame, max_terms: int = 1000) -> DataFrame:
    # Tokens are materialised as a column first: an expression inside the bigram
    # lambda would otherwise be re-evaluated for every element.
    tokens = prepared.select("complaint_id", word_tokens(F.col("text")).alias("tokens"))
    docs = tokens.select("complaint_id", with_bigrams(F.col("tokens")).alias("terms"))
    return tfidf(docs, "complaint_id", "terms", max_terms=max_terms)


def word_sequences(prepared: DataFrame, vocab_size: int = 20000, length: int = 512) -> DataFrame:
    docs = prepared.select("complaint_id", word_tokens(F.col("text")).alias("tokens"))
    vocab = frequency_vocabulary(docs.select(F.explode("tokens").alias("token")), "token", vocab_size)
    return encode_sequences(docs, "complaint_id", "tokens", vocab, "token", length)


# ---------------------------------------------------------------- jobs


def _complaints(spark, data_dir):
    return read_table(spark, data_dir, "complaints")


def complaint_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_counts(_complaints(spark, data_dir))


def complaint_company_relief_crosstab(spark, data_dir):
    return company_relief_crosstab(_complaints(spark, data_dir))


def complaint_missing_profile(spark, data_dir):
    return missing_profile(_complaints(spark, data_dir))


def complaint_narrative_lengths(spark, data_dir):
    return narrative_lengths(_complaints(spark, data_dir))


def complaint_text_prepare(spark, data_dir):
    return text_prepare(_complaints(spark, data_dir))


def complaint_tfidf(spark, data_dir):
    return tfidf_terms(text_prepare(_complaints(spark, data_dir)))


def complaint_word_sequences(spark, data_dir):
    return word_sequences(text_prepare(_complaints(spark, data_dir)))


def complaint_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 200 narrated complaints of each product for labelling by hand, weighted back to all of them."""
    narrated = _complaints(spark, data_dir).where(F.col("narrative").isNotNull()).select("complaint_id", "product", "narrative")
    return sample_per_group(narrated, "complaint_id", "product", 200)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_RELIEF = ("CASE WHEN company_response IN ('Closed with monetary relief', 'Closed with non-monetary relief') "
           "THEN 1 ELSE 0 END")

PRODUCT_COUNTS_SQL = f"""
SELECT product, count(*) AS complaints, count(*) / (SELECT count(*) FROM complaints) AS share,
  avg({_RELIEF}) AS relief_rate
FROM complaints WHERE product IS NOT NULL GROUP BY product"""

COMPANY_RELIEF_CROSSTAB_SQL = f"""
WITH top AS (SELECT company FROM complaints GROUP BY company ORDER BY count(*) DESC, company LIMIT 20)
SELECT company, nullif(count(*) FILTER (WHERE {_RELIEF} = 0), 0) AS relief_0,
  nullif(count(*) FILTER (WHERE {_RELIEF} = 1), 0) AS relief_1
FROM complaints WHERE company IN (SELECT company FROM top) GROUP BY company"""

MISSING_PROFILE_SQL = """
WITH t AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE complaint_id IS NULL OR date_received IS NULL OR product IS NULL OR sub_product IS NULL
      OR company IS NULL OR state IS NULL OR narrative IS NULL OR company_response IS NULL
      OR consumer_disputed IS NULL) AS inc
  FROM complaints
)
SELECT u.column_name, u.nulls, t.inc / t.n AS incomplete_share
FROM (
  UNPIVOT (SELECT count(*) - count(complaint_id) AS complaint_id, count(*) - count(date_received) AS date_received,
      count(*) - count(product) AS product, count(*) - count(sub_product) AS sub_product,
      count(*) - count(company) AS company, count(*) - count(state) AS state,
      count(*) - count(narrative) AS narrative, count(*) - count(company_response) AS company_response,
      count(*) - count(consumer_disputed) AS consumer_disputed FROM complaints)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls
) u, t"""

NARRATIVE_LENGTHS_SQL = """
WITH w AS (
  SELECT CAST(len(list_filter(string_split(trim(narrative), ' '), lambda x: x != '')) AS DOUBLE) AS words
  FROM complaints WHERE narrative IS NOT NULL
),
r AS (SELECT min(words) AS lo, max(words) AS hi FROM w),
b AS (
  SELECT CAST(CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((w.words - r.lo) / ((r.hi - r.lo) / 20)), 19) END
    AS INTEGER) AS bin
  FROM w, r
),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.g AS INTEGER) AS bin, r.lo + g.g * (r.hi - r.lo) / 20 AS lo, r.lo + (g.g + 1) * (r.hi - r.lo) / 20 AS hi,
  coalesce(c.n, 0) AS count
FROM r, range(0, 20) g(g) LEFT JOIN c ON c.bin = g.g"""

TEXT_PREPARE_SQL = f"""
SELECT complaint_id,
  concat_ws(' ', product, sub_product, company, regexp_replace(narrative, '\\{{[^}}]*\\}}', 'amount', 'g')) AS text,
  {_RELIEF} AS relief
FROM complaints WHERE narrative IS NOT NULL"""

_TOKENS = "regexp_extract_all(lower(text), '[\\pL\\pM\\p{Nd}\\p{Pc}]{2,}')"

TFIDF_SQL = f"""
WITH prep AS ({TEXT_PREPARE_SQL}),
tok AS (SELECT complaint_id, {_TOKENS} AS t FROM prep),
terms AS (
  SELECT complaint_id, unnest(t) AS term FROM tok
  UNION ALL
  SELECT complaint_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM tok
  WHERE len(t) >= 2
),
tf AS (SELECT complaint_id, term, count(*) AS tf FROM terms GROUP BY ALL),
n AS (SELECT count(*) AS n FROM prep),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term),
vocab AS (
  SELECT term, ln((1 + n.n) / (1 + df)) + 1 AS idf FROM st, n WHERE df <= 0.8 * n.n
  ORDER BY total DESC, term LIMIT 1000
),
w AS (SELECT tf.complaint_id, tf.term, tf.tf * v.idf AS raw FROM tf JOIN vocab v USING (term))
SELECT complaint_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY complaint_id)) AS weight FROM w"""

WORD_SEQUENCES_SQL = f"""
WITH prep AS ({TEXT_PREPARE_SQL}),
tok AS (SELECT complaint_id, {_TOKENS} AS t FROM prep),
cnt AS (SELECT unnest(t) AS token FROM tok),
vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY count(*) DESC, token) + 1 AS INTEGER) AS id
  FROM cnt GROUP BY token ORDER BY count(*) DESC, token LIMIT 20000
),
pos AS (SELECT complaint_id, unnest(t[1:512]) AS token, generate_subscripts(t[1:512], 1) AS p FROM tok),
ids AS (
  SELECT pos.complaint_id, list(coalesce(v.id, 1) ORDER BY pos.p) AS ids
  FROM pos LEFT JOIN vocab v ON v.token = pos.token GROUP BY pos.complaint_id
)
SELECT tok.complaint_id,
  CAST(list_concat(coalesce(ids.ids, []), list_transform(range(512 - len(coalesce(ids.ids, []))), lambda x: 0)) AS INTEGER[])
    AS ids
FROM tok LEFT JOIN ids ON ids.complaint_id = tok.complaint_id"""
