"""One vector for many: means of looked-up word vectors, and sums weighted by attention."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def mean_word_vectors(docs: DataFrame, tokens_col: str, words: list[str], vectors: np.ndarray) -> DataFrame:
    """``docs`` with tokens, known and vector: the number of tokens, of those in ``words``, and their mean vector.

    A word outside ``words`` counts as zeros, and so does a row without tokens. Words are added up in the order
    of ``words``, so texts of the same words get the same vector whatever their order.
    """
    width = vectors.shape[1]

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = pa.array(words, pa.string())
        for batch in batches:
            lists = batch.column(tokens_col)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            at = pc.fill_null(pc.index_in(lists.flatten(), value_set=lookup), -1).to_numpy(zero_copy_only=False)
            means, known, begin = np.zeros((batch.num_rows, width)), np.zeros(batch.num_rows, np.int64), 0
            for row, size in enumerate(sizes):
                found, counts = np.unique(at[begin:begin + size], return_counts=True)
                found, counts = found[found >= 0], counts[found >= 0]
                begin += size
                known[row] = counts.sum()
                if len(found):
                    means[row] = counts @ vectors[found] / size
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, means.size + 1, width), pa.int32()), pa.array(means.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int32()), pa.array(known, pa.int32()), lists], [*batch.schema.names, "tokens", "known", "vector"])

    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(pool, f"{schema}, tokens int, known int, vector array<double>")


def attention_weights(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Softmax within each group of neighbouring rows, which begin at ``starts``.

    The highest score of a group is taken off first, so no exponential overflows.
    """
    sizes = np.diff(np.append(starts, len(scores)))
    raised = np.exp(scores - np.repeat(np.maximum.reduceat(scores, starts), sizes))
    return raised / np.repeat(np.add.reduceat(raised, starts), sizes)


def attention_pool(rows: np.ndarray, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each group's sum of ``rows`` weighted by the softmax of their scores, and the weights."""
    weights = attention_weights(scores, starts)
    return np.add.reduceat(rows * weights[:, None], starts), weights
