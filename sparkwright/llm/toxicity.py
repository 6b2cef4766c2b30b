"""Toxicity scores from the nearest labelled examples.

Texts are vectors over the beginnings of all their words, weighted by TF-IDF with
document frequencies over the whole corpus; terms that labelled texts tie to
toxicity weigh more. The exact nearest examples by cosine come from one product of
matrices for the terms that many examples share, and from an inverted index for
the others. The neighbours' labels, weighted by closeness, give the score, and the
nearest toxic example is the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.rows import documents, fresh, own_id, saved
from sparkwright.llm.word_hashes import text_slices
from sparkwright.sources.tables import read_table

#: The index holds at most so many labelled documents, drawn by hash.
EXAMPLES = 16_000
NEIGHBOURS = 15
#: Texts that are compared at once, their bytes, and examples whose matrix is laid out for them at a time.
BATCH, BATCH_BYTES, BLOCK = 250, 1_000_000, 500
#: Entries of the inverted index that are added up at a time.
POSTINGS = 250_000
#: Terms in more than this share of the examples are columns of the matrix.
FREQUENT = 0.05
#: Terms are the first so many letters of each word; lengths between or below these add nothing to what they tell.
BEGINNINGS = (4, 6)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def term_counts(texts: pa.Array, terms: pa.Array | None = None) -> tuple[np.ndarray, pa.Array | np.ndarray, np.ndarray]:
    """(row, term, count) of the word beginnings in ``texts``; terms as positions in ``terms`` if given."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    rows = np.repeat(np.arange(len(texts)), np.diff(np.asarray(words.offsets)))
    coded = pc.dictionary_encode(words.flatten())
    distinct = pc.utf8_trim(pc.utf8_lower(coded.dictionary), PUNCTUATION)
    codes = np.asarray(coded.indices)
    found_rows, found_terms = [], []
    # the length is part of the term, so a short word is a term of its own
    beginnings = [pc.binary_join_element_wise(str(n), pc.utf8_slice_codeunits(distinct, 0, n), "") for n in BEGINNINGS]
    if terms is not None:  # looked up together, since each lookup first hashes all terms
        places = np.split(pc.fill_null(pc.index_in(pa.concat_arrays(beginnings), value_set=terms), -1).to_numpy(zero_copy_only=False), len(BEGINNINGS))
    for k, names in enumerate(beginnings):
        if terms is not None:
            at = places[k][codes]
            found_rows.append(rows[at >= 0])
            found_terms.append(at[at >= 0])
        else:
            found_rows.append(rows)
            found_terms.append(names.take(pa.array(codes)))
    row = np.concatenate(found_rows)
    if terms is None:
        coded = pc.dictionary_encode(pa.concat_arrays(found_terms))
        pairs, n = np.unique(row * (len(coded.dictionary) + 1) + np.asarray(coded.indices), return_counts=True)
        return pairs // (len(coded.dictionary) + 1), coded.dictionary.take(pa.array(pairs % (len(coded.dictionary) + 1))), n
    pairs, n = np.unique(row * (len(terms) + 1) + np.concatenate(found_terms), return_counts=True)
    return pairs // (len(terms) + 1), pairs % (len(terms) + 1), n


def weighted_terms(examples: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All terms of the examples (text, toxic), how much more each weighs for its tie to toxicity, and how many hold it.

    The factor is 1 plus the root of the log-likelihood ratio, less the 1 that chance gives on average, for
    terms that are more frequent in toxic examples than in all, and 1 for the others.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, terms, _ = term_counts(part.column("text"))
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)[rows]
                counts = pa.table({"term": terms, "toxic": toxic.astype(np.int64), "all": np.ones(len(rows), np.int64)}).group_by("term").aggregate([("toxic", "sum"), ("all", "sum")])
                yield from counts.select(["term", "toxic_sum", "all_sum"]).rename_columns(["term", "toxic", "n"]).to_batches()

    sizes = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    toxic, clean = sizes["toxic"], sizes["n"] - sizes["toxic"]
    found = examples.mapInArrow(count, "term string, toxic long, n long").groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("n").alias("n")).toArrow().sort_by("term")
    t, n = (found.column(k).to_numpy().astype(float) for k in ("t", "n"))
    if not toxic or not clean:
        return found.column("term").to_pylist(), np.ones(len(t)), n.astype(np.int64)
    share = n / (toxic + clean)
    part = lambda seen, size: seen * np.log(np.maximum(seen, 0.5) / (share * size))
    ratio = np.where(t / toxic > share, 2 * (part(t, toxic) + part(n - t, clean)), 0)
    return found.column("term").to_pylist(), 1 + np.sqrt(np.maximum(ratio - 1, 0)), n.astype(np.int64)


class ToxicIndex:
    """Labelled vectors: a matrix for frequent terms, an inverted index for the others."""

    def __init__(self, terms: list[str] | pa.Array, idf: np.ndarray, seen: np.ndarray, texts: pa.Array, toxic: np.ndarray, ids: np.ndarray):
        """``seen`` tells how many of ``texts`` hold each term, so that every entry goes straight to its place."""
        self.terms, self.idf, self.base = pa.array(terms, pa.string()), idf, float(toxic.mean()) if len(toxic) else 0.0
        self.toxic, self.ids = toxic.astype(float), ids
        frequent = np.flatnonzero(seen > FREQUENT * len(texts))
        self.width, self.column = len(frequent), np.full(len(idf), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        shared = int(seen[frequent].sum())
        self.common = np.empty(shared, np.int64), np.empty(shared, np.float32)  # ascending places in the matrix, and weights
        self.starts = np.append(0, np.cumsum(np.where(self.column < 0, seen, 0)))
        self.postings = np.empty(self.starts[-1], np.int32), np.empty(self.starts[-1], np.float32)
        free, filled = self.starts[:-1].copy(), 0
        for low in range(0, len(texts), 250):  # what a slice needs for counting is many times its vectors
            rows, columns, weights = self.vectors(texts.slice(low, 250))
            at = self.column[columns]
            n = int((at >= 0).sum())
            for held, values in zip(self.common, ((rows + low) * self.width + at, weights)):
                held[filled:filled + n] = values[at >= 0]
            filled += n
            order = np.flatnonzero(at < 0)
            order = order[np.argsort(columns[order], kind="stable")]
            terms_here, begins, sizes = np.unique(columns[order], return_index=True, return_counts=True)
            place = np.repeat(free[terms_here] - begins, sizes) + np.arange(len(order))
            self.postings[0][place], self.postings[1][place] = rows[order] + low, weights[order]
            free[terms_here] += sizes

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, weight) of unit-length TF-IDF vectors."""
        rows, columns, n = term_counts(texts, self.terms)
        weights = (1 + np.log(n)) * self.idf[columns]
        norms = np.sqrt(np.bincount(rows, weights**2, len(texts)))
        return rows, columns, weights / norms[rows]

    def cosines(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
        """The cosine of each of ``size`` vectors with each example."""
        at = self.column[columns]
        dense = np.zeros((size, self.width), np.float32)
        dense[rows[at >= 0], at[at >= 0]] = weights[at >= 0]
        found = np.empty((size, len(self.toxic)), np.float32)
        room = np.empty((min(BLOCK, len(self.toxic)), self.width), np.float32)
        for low in range(0, len(self.toxic), BLOCK):
            matrix = room[:len(self.toxic) - low]
            matrix.fill(0)
            a, b = np.searchsorted(self.common[0], [low * self.width, (low + len(matrix)) * self.width])
            matrix.ravel()[self.common[0][a:b] - low * self.width] = self.common[1][a:b]
            found[:, low:low + len(matrix)] = dense @ matrix.T
        rows, columns, weights = rows[at < 0], columns[at < 0], weights[at < 0]
        first = self.starts[columns]
        counts = self.starts[columns + 1] - first
        upto, ends, a = np.cumsum(counts), np.searchsorted(rows, rows, "right"), 0
        while a < len(rows):  # one text at a time, whose sums stay in cache; a long one can have millions of postings
            b = max(min(int(np.searchsorted(upto, upto[a] - counts[a] + POSTINGS, "right")), int(ends[a])), a + 1)
            n = counts[a:b]
            posting = np.arange(n.sum()) + np.repeat(first[a:b] - (np.cumsum(n) - n), n)
            found[rows[a]] += np.bincount(self.postings[0][posting], self.postings[1][posting] * np.repeat(weights[a:b], n), len(self.toxic))
            a = b
        return found

    def nearest(self, columns: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples nearest to a vector and their cosines."""
        return self.best(self.cosines(np.zeros(len(columns), int), columns, weights, 1)[0])

    def best(self, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of highest cosine above 0, ties by position in the index, and their cosines."""
        least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0
        found = np.flatnonzero((cosines > 0) & (cosines >= least - 1e-6))
        found = found[np.lexsort((found, -np.round(cosines[found], 6)))][:NEIGHBOURS]
        return found, cosines[found].astype(float)

    def score(self, cosines: np.ndarray) -> tuple[float, int | None]:
        """(score, id of the nearest toxic example): votes weighted by squared cosine, with the base rate as one more vote."""
        best, cosines = self.best(cosines)
        votes = cosines**2
        toxic = self.toxic[best] > 0
        return float((votes[toxic].sum() + self.base * 0.5) / (votes.sum() + 0.5)), int(self.ids[best[toxic][0]]) if toxic.any() else None

    def judge(self, texts: pa.Array, ids: list[int | None]) -> tuple[np.ndarray, list[int | None]]:
        """Score and evidence of each text; a document's own label, known by its id, has no vote."""
        rows, columns, weights = self.vectors(texts)
        scores, evidence = np.full(len(texts), self.base), [None] * len(texts)
        cosines = self.cosines(rows, columns, weights, len(texts))
        for i in np.unique(rows).tolist():
            cosines[i, self.ids == ids[i]] = 0
            scores[i], evidence[i] = self.score(cosines[i])
        return scores, evidence


def learnt_examples(docs: DataFrame, labels: DataFrame, learn: Column, examples: int = EXAMPLES) -> Broadcast:
    """The index of the labelled ``docs`` where ``learn`` holds, built once and sent to every worker."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    drawn = known.where(learn).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    sample = saved(texts.join(F.broadcast(drawn), "doc_id"))  # at most ``examples`` rows are broadcast
    terms, ties, seen_in_examples = weighted_terms(sample.withColumn("toxic", F.col("toxic").cast("long")))
    names = docs.sparkSession.sparkContext.broadcast(pa.array(terms, pa.string()))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, size = np.zeros(len(ties), np.int64), 0
        for batch in batches:
            for part in text_slices(batch, "text", BATCH_BYTES):
                seen += np.bincount(term_counts(part.column("text"), names.value)[1], minlength=len(ties))
                size += part.num_rows
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(seen[held], size))], ["term", "n"])

    counted = texts.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counted = counted.toArrow()  # one row per term
    n = np.zeros(len(ties) + 1)
    n[counted.column("term").to_numpy()] = counted.column("n").to_numpy()  # the number of documents comes last
    idf = np.log((1 + n[-1]) / (1 + n[:-1])) + 1
    known = sample.select("doc_id", F.col("toxic").cast("long").alias("toxic"), "text").toArrow().sort_by("doc_id").combine_chunks()
    built = ToxicIndex(
        names.value, idf * ties, seen_in_examples, pa.array(known.column("text").to_pylist(), pa.string()), known.column("toxic").to_numpy(), known.column("doc_id").to_numpy())
    return docs.sparkSession.sparkContext.broadcast(built)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts are compared at once."""
    for at in range(0, batch.num_rows, BATCH):
        yield from text_slices(batch.slice(at, BATCH), "text", BATCH_BYTES)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, examples: int = EXAMPLES) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by the labelled ones (``labels``: doc_id, toxic) where ``learn`` holds.

    Returns doc_id, score (0 to 1), predicted (1 from 0.5) and evidence (doc_id of the nearest toxic
    example, if any). Texts that share no term with an example, empty and null ones included, get the
    share of toxic examples. Without usable labels every score is 0.
    """
    shared = learnt_examples(docs, labels, learn, examples)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                scores, evidence = shared.value.judge(part.column("text"), part.column("doc_id").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(evidence, pa.int64())], ["doc_id", "score", "predicted", "evidence"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(judge, "doc_id long, score double, predicted int, evidence long")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is never learnt from: one in five, by the CRC-32 of its id."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(c.cast("string").cast("binary")) % 5 == 0


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted toxic, each judged by its own text where it lies."""
    key = fresh(docs, "row_key")
    keyed = docs.withColumn(key, own_id())
    shared = learnt_examples(keyed.select(F.col(key).alias("doc_id"), "text"), labels, ~held_out())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                scores, _ = shared.value.judge(part.column("text"), part.column(key).to_pylist())
                yield part.filter(pa.array(scores < 0.5)).drop_columns([key])

    return keyed.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    scored = score_toxicity(documents(spark, data_dir), read_table(spark, data_dir, "labels"), ~held_out())
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "evidence")
