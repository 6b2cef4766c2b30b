"""Where the sources of a language use words differently, from exact word counts.

A document's text is lower-cased and stripped of everything but letters by one
``bytes.translate``; ``bytes.split`` and a ``Counter`` give its words. Arrow
adds these up over a batch and Spark over the table, so only one row for each
word of each source and language remains. All shares are whole billionths.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.rows import documents, saved
from sparkwright.llm.word_hashes import text_slices

#: ASCII letters become lower case, all other ASCII characters blanks; bytes of other characters stay.
TO_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
ROWS_PER_SLICE = 200_000
CELLS = 2_000_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, counts, sizes = [], [], []
            for text in part.column("text").to_pylist():
                found = Counter(text.encode().translate(TO_LETTERS).split())
                words.extend(found)
                counts.extend(found.values())
                sizes.append(len(found))
            row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            table = pa.table({
                "lang": part.column("lang").take(row), "source": part.column("source").take(row),
                "term": pa.array(words, pa.binary()).cast(pa.string()), "n": pa.array(counts, pa.int64())})
            totals = table.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            yield from totals.select(["lang", "source", "term", "n_sum", "n_count"]).rename_columns(["lang", "source", "term", "n", "docs"]).to_batches()


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (its occurrences there) and docs (documents there that hold it)."""
    found = docs.mapInArrow(_count_words, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 * (n + 1) / (total + terms)), in decimals since the product can pass 64 bits."""
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)"))


def _differences(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """For each ordered pair of sources, the summed difference over the given terms.

    A source without a term has its ``unseen`` share there. Terms are taken some at a time, so that a
    table of terms by sources never has more than about ``CELLS`` cells.
    """
    sources = sources.sort_values("source", ignore_index=True)
    unseen, names = sources.unseen.to_numpy(np.int64), sources.source.to_numpy()
    totals = np.zeros((len(names), len(names)), np.int64)
    if len(terms):
        row = pd.factorize(terms.term)[0]
        order = np.argsort(row, kind="stable")
        row, column, share = row[order], pd.Index(names).get_indexer(terms.source)[order], terms.p.to_numpy(np.int64)[order]
        step = max(1, CELLS // len(names))
        for begin in range(0, int(row[-1]) + 1, step):
            a, b = np.searchsorted(row, [begin, begin + step])
            p = np.tile(unseen, (int(row[b - 1]) - begin + 1, 1))
            p[row[a:b] - begin, column[a:b]] = share[a:b]
            for s in range(len(names)):
                totals[s] += ((p[:, s:s + 1] - p) ** 2 // p).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = sources["lang"].iloc[0] if len(sources) else None
    return pd.DataFrame({"lang": lang, "source": names[one], "item": names[other], "value": totals[one, other]})


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Report how each source of a language differs from the others, and by which words.

    A language keeps the terms that at least ``least_docs`` of its documents hold. A source's share p of a
    term is 1 + floor(10**9 * (count + 1) / (all its kept words + kept terms)), and its difference from a
    share q is floor((p - q)**2 / q). Returns lang, source, part, item, value, rank:

    - part ``pair``: item is another source of the language, value the difference summed over all kept terms
      (0 if there are none);
    - part ``term``: item is a term that the source uses more than its language does, value its difference,
      for the ``top`` greatest.

    ``rank`` counts from 1 by falling value, then by item. Null lang, source and text count as empty;
    repeated rows each count; a source without words still has its pairs; an empty table gives no rows.
    Other columns are ignored. The result has one row for each pair of sources, so a language's sources
    must be few enough to pair; its terms may be any number.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    same_term = Window.partitionBy("lang", "term")
    counted = word_counts(docs).withColumn("lang_docs", F.sum("docs").over(same_term)).withColumn("lang_n", F.sum("n").over(same_term))
    kept = saved(counted.where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs"))
    langs = kept.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(F.count("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = saved(
        docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_total", "total"]))

    shares = kept.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    above = shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where("p > q")
    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)

    slices = math.ceil(kept.count() / ROWS_PER_SLICE) or 1
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("slice"))
    unseen = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    everywhere = sources.select("lang", "source", unseen.alias("unseen"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    parts = dealt.groupBy("lang", "slice").cogroup(everywhere.groupBy("lang", "slice")).applyInPandas(_differences, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    pairs = pairs.withColumn("rank", F.row_number().over(ranking))
    return pairs.select(*terms.columns).unionByName(terms)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language in ``documents`` differ, and by which words."""
    return source_divergence(documents(spark, data_dir))


#: The same report for the ``documents`` table, in DuckDB's SQL.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
vocabulary AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 3),
counts AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
sizes AS (SELECT lang, count(*) AS terms, sum(lang_n) AS lang_total FROM vocabulary GROUP BY lang),
grid AS (
    SELECT s.lang, s.source, v.term, v.lang_n, coalesce(c.n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) s JOIN vocabulary v USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER (PARTITION BY lang, source) + terms)::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (lang_n + 1) // (lang_total + terms)::HUGEINT AS q
    FROM grid JOIN sizes USING (lang)),
pair_sums AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pair_sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
