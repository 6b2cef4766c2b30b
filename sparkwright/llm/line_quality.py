"""Quality rules: counts of each text, and a labeller of its lines as content or boilerplate.

A linear-chain conditional random field scores each line by its features and by
the state of the line before it. Viterbi decoding gives the most likely states
of all lines of a document, and the share of words in content lines decides
whether the document stays. The field is trained on documents marked good or
bad; Spark computes the features and decodes every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.rows import documents
from sparkwright.llm.word_hashes import mixed, text_slices
from sparkwright.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
DIGITS = b"0123456789"
WINDOW = 5
#: The field learns from so many labelled documents, those with more lines than this left out.
FIT_DOCUMENTS = 2_000
FIT_LINES = 64


def _count(data: bytes, characters: bytes) -> int:
    """How many of ``characters`` are in ``data``."""
    return len(data) - len(data.translate(None, characters))


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that the text holds at least twice."""
    if len(words) <= WINDOW:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = h[:len(h) - WINDOW + 1]
    for k in range(1, WINDOW):
        runs = mixed(runs) + h[k:len(h) - WINDOW + 1 + k]
    in_order = np.sort(runs)
    repeated = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(runs, repeated))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _features(line: bytes, words: list[bytes], seen: bool) -> tuple[float, ...]:
    size = sum(map(len, words))
    n = len(words)
    return (
        1.0,
        min(1.0, 4 * _count(line, SYMBOLS) / size),
        1 - len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        float(n < 5),
        float(seen),
        min(1.0, 4 * _count(line, DIGITS) / size),
        float(words[-1][-1] in b".!?"),
        min(2.0, size / n / 10),
    )


def read_lines(text: str) -> tuple[tuple[int, ...], list[tuple[float, ...]], list[int]]:
    """The text's counts, and features and number of words of each of its lines that has a word.

    The counts are n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.
    """
    data = text.encode()
    all_words = data.split()
    seen: set[bytes] = set()
    features, sizes, copies = [], [], 0
    for line in data.split(b"\n"):
        words = line.split()
        if words:
            copies += line in seen
            features.append(_features(line, words, line in seen))
            sizes.append(len(words))
            seen.add(line)
    counts = (len(all_words), len(text) - _count(data, SPACES), _count(data, SYMBOLS), copies, _repeated_words(all_words))
    return counts, features, sizes


@dataclass
class LineField:
    """A conditional random field over two states per line: 0 content, 1 boilerplate.

    ``weights`` score a line's features for boilerplate; ``moves[a, b]`` scores state b after state a.
    """

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely state of each line; ``lengths`` tells how many lines each text has, in order."""
        states = np.zeros(len(features), np.int8)
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        scores = features @ self.weights
        best, back = np.zeros((len(order), 2)), []
        for t in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-lengths, -t, "left"))  # texts with more than t lines
            paths = best[:n, :, None] + self.moves * (t > 0)
            back.append(paths.argmax(axis=1).astype(np.int8))
            best[:n] = paths.max(axis=1)
            best[:n, 1] += scores[first[:n] + t]
        state = best.argmax(axis=1).astype(np.int8)
        for t in range(len(back) - 1, -1, -1):
            n = len(back[t])
            states[first[:n] + t] = state[:n]
            state[:n] = back[t][np.arange(n), state[:n]]
        return states

    @staticmethod
    def fit(features: np.ndarray, lengths: np.ndarray, states: np.ndarray, steps: int = 500, rate: float = 0.3, penalty: float = 1e-5) -> LineField:
        """Maximise the likelihood of ``states`` by gradient steps that adapt to each weight (Adam).

        Texts are laid side by side, the longest first, so that each step of the forward and backward pass
        handles one line of all texts.
        """
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths.max(initial=0)))]
        rows = [first[:n] + t for t, n in enumerate(active)]
        seen_moves = np.zeros((2, 2))
        for before, now in zip(rows, rows[1:]):
            np.add.at(seen_moves, (states[before[:len(now)]], states[now]), 1)
        target = features.T @ states
        values = np.zeros(features.shape[1] + 4)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            weights, moves = values[:-4], values[-4:].reshape(2, 2)
            chance, pair = _marginals(np.stack([np.zeros(len(features)), features @ weights], axis=1), np.exp(moves), rows)
            slope = np.concatenate([features.T @ chance - target, (pair - seen_moves).ravel()]) / len(features) + penalty * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return LineField(values[:-4], values[-4:].reshape(2, 2))


def _marginals(scores: np.ndarray, moves: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance to be boilerplate, and the expected number of each pair of neighbouring states."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    for t, now in enumerate(rows):
        value = local[now] if t == 0 else (ahead[rows[t - 1][:len(now)]] @ moves) * local[now]
        ahead[now] = value / value.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for before, now in zip(rows[-2::-1], rows[:0:-1]):
        before = before[:len(now)]
        rest = local[now] * behind[now]
        joint = ahead[before][:, :, None] * moves * rest[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        value = rest @ moves.T
        behind[before] = value / value.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), pairs


def fit_line_field(docs: DataFrame, labels: DataFrame, most_documents: int = FIT_DOCUMENTS, most_lines: int = FIT_LINES) -> LineField | None:
    """Learn the field from ``labels`` (doc_id, quality: 1 good, 0 bad) of ``docs``.

    All lines of a bad document count as boilerplate, those of a good one as content. A hash of doc_id draws
    ``most_documents`` labels, so the sample that reaches the driver is bounded. None without both kinds.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lines = [read_lines(t)[1] for t in part.column("text").to_pylist()]
                flat = [[x for line in text for x in line] if len(text) <= most_lines else [] for text in lines]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality").cast(pa.int32()), pa.array(flat, pa.list_(pa.float64()))], ["doc_id", "quality", "lines"])

    found = texts.mapInArrow(measure, "doc_id long, quality int, lines array<double>").where("size(lines) > 0").toPandas()
    if found.quality.nunique() < 2:
        return None
    found = found.assign(length=found.lines.map(len)).sort_values(["doc_id", "length"])
    width = len(_features(b"a", [b"a"], False))
    lengths = found.length.to_numpy() // width
    return LineField.fit(np.concatenate(found.lines.to_list()).reshape(-1, width), lengths, np.repeat(1 - found.quality.to_numpy(), lengths))


def judge_documents(docs: DataFrame, field: LineField | None, least_content: float = 0.8) -> DataFrame:
    """Judge each row of ``docs`` by its text's counts and by the share of its words in content lines.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in five-word windows that occur twice or
    more), base_failed (under ten words, or over a fifth of them repeated), kept and content_share.
    ``kept`` needs a passed base and ``least_content`` of the words in content lines. Without a field all
    lines are content. A null or blank text has no words, fails the base, and has a null content_share.
    Repeated rows are judged each, whole texts are read, other columns are ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                read = [read_lines(t or "") for t in part.column("text").to_pylist()]
                lengths = np.array([len(r[2]) for r in read])
                features = np.array([line for r in read for line in r[1]]).reshape(int(lengths.sum()), -1)
                words = np.array([n for r in read for n in r[2]], np.int64)
                content = words * (field.decode(features, lengths) == 0) if field and len(words) else words
                before = np.concatenate([[0], np.cumsum(content)])
                ends = np.cumsum(lengths)
                kept_words = before[ends] - before[ends - lengths]
                counts = np.array([r[0] for r in read], np.int64)
                share = pa.array(kept_words / np.maximum(counts[:, 0], 1), mask=counts[:, 0] == 0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.T), share], ["doc_id", *names, "content_share"])

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", content_share double"
    judged = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, schema)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *names, failed.alias("base_failed"), (~failed & (F.col("content_share") >= least_content)).alias("kept"), "content_share")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all ``documents`` with a field learnt from the quality marks in ``labels``."""
    docs = documents(spark, data_dir)
    return judge_documents(docs, fit_line_field(docs, read_table(spark, data_dir, "labels")))
