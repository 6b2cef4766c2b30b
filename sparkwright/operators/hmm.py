"""Hidden Markov model likelihoods of symbol sequences, forward and backward.

The model (initial, transition and emission probabilities) is a few hundred
numbers and travels with the task. Sequences are scored inside Arrow batches
(``mapInPandas``): a batch is padded to its longest sequence and the scaled
forward and backward recursions advance all its sequences together, one
position per step, so Python work is per position of a batch, not per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


#: Padded positions that a task works on at once.
CELLS = 2_000_000


def _encode(seqs: pd.Series, alphabet: str) -> tuple[np.ndarray, np.ndarray]:
    """(symbol numbers padded to the longest sequence, lengths); other symbols share the number after the last."""
    lengths = seqs.str.len().to_numpy()
    letters = np.array([ord(c) for c in alphabet])
    table = np.full(letters.max() + 2, len(alphabet))
    table[letters] = np.arange(len(alphabet))
    symbols = np.frombuffer("".join(seqs).encode("utf-32-le"), np.uint32)
    codes = np.full((len(seqs), max(lengths.max(), 1)), len(alphabet))
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = table[np.minimum(symbols, len(table) - 1)]
    return codes, lengths


def _by_length(batches: Iterator[pd.DataFrame], seq: str) -> Iterator[pd.DataFrame]:
    """The rows in parts of similar lengths, so that one long sequence doesn't pad all others."""
    for batch in batches:
        batch = batch.assign(**{seq: batch[seq].fillna("")})
        batch = batch.iloc[np.argsort(-batch[seq].str.len().to_numpy(), kind="stable")]
        while len(batch):
            rows = max(1, CELLS // max(1, len(batch[seq].iloc[0])))
            yield batch.iloc[:rows]
            batch = batch.iloc[rows:]


def forward_backward_loglik(codes: np.ndarray, lengths: np.ndarray, start: np.ndarray, trans: np.ndarray,
                            emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each padded sequence by the scaled forward and by the scaled backward pass."""
    n, width = codes.shape
    fwd = np.zeros(n)
    alpha = start[None, :] * emit[:, codes[:, 0]].T
    c = alpha.sum(1)
    fwd += np.log(c)
    alpha /= c[:, None]
    for t in range(1, width):
        live = t < lengths
        nxt = (alpha @ trans) * emit[:, codes[:, t]].T
        c = nxt.sum(1)
        fwd += np.where(live, np.log(np.where(live, c, 1.0)), 0.0)
        alpha = np.where(live[:, None], nxt / np.where(live, c, 1.0)[:, None], alpha)
    bwd = np.zeros(n)
    beta = np.ones((n, len(start)))
    for t in range(width - 1, 0, -1):
        live = t < lengths
        nxt = (emit[:, codes[:, t]].T * beta) @ trans.T
        c = nxt.sum(1)
        bwd += np.where(live, np.log(np.where(live, c, 1.0)), 0.0)
        beta = np.where(live[:, None], nxt / np.where(live, c, 1.0)[:, None], beta)
    first = (start[None, :] * emit[:, codes[:, 0]].T * beta).sum(1)
    bwd += np.log(first)
    return fwd, bwd


def sequence_loglik(df: DataFrame, key: str, seq: str, alphabet: str, start: np.ndarray, trans: np.ndarray,
                    emit: np.ndarray) -> DataFrame:
    """(key, length, loglik_forward, loglik_backward) per row. ``emit`` is states x (alphabet + 1):
    the last column is the probability of any symbol outside the alphabet."""
    key_type = dict(df.dtypes)[key]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in _by_length(batches, seq):
            codes, lengths = _encode(b[seq], alphabet)
            f, bk = forward_backward_loglik(codes, lengths, start, trans, emit)
            yield pd.DataFrame({key: b[key], "length": lengths.astype("int32"), "loglik_forward": f,
                                "loglik_backward": bk})

    return df.select(key, seq).mapInPandas(
        score, f"{key} {key_type}, length int, loglik_forward double, loglik_backward double")


def viterbi(codes: np.ndarray, lengths: np.ndarray, start: np.ndarray, trans: np.ndarray,
            emit: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Most likely state path of each padded sequence and its log-probability (log-space Viterbi).
    Ties keep the lowest state index."""
    n, width = codes.shape
    with np.errstate(divide="ignore"):
        ls, lt, le = np.log(start), np.log(trans), np.log(emit)
    score = ls[None, :] + le[:, codes[:, 0]].T
    back = np.zeros((n, width, len(start)), dtype=np.int32)
    for t in range(1, width):
        cand = score[:, :, None] + lt[None, :, :]
        arg = cand.argmax(1)
        nxt = np.take_along_axis(cand, arg[:, None, :], 1)[:, 0, :] + le[:, codes[:, t]].T
        live = (t < lengths)[:, None]
        back[:, t, :] = np.where(live, arg, 0)
        score = np.where(live, nxt, score)
    best = score.argmax(1)
    states, at = np.zeros((n, width), dtype=np.int32), best
    for t in range(width - 1, -1, -1):
        states[:, t] = at
        at = np.where(t < lengths, back[np.arange(n), t, at], at)
    return [path[:length] for path, length in zip(states, lengths)], score[np.arange(n), best]


def decode_states(df: DataFrame, key: str, seq: str, alphabet: str, start: np.ndarray, trans: np.ndarray,
                  emit: np.ndarray) -> DataFrame:
    """(key, states, log_prob): the most likely hidden state of every symbol, per row."""
    key_type = dict(df.dtypes)[key]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in _by_length(batches, seq):
            codes, lengths = _encode(b[seq], alphabet)
            paths, lp = viterbi(codes, lengths, start, trans, emit)
            yield pd.DataFrame({key: b[key], "states": [p.tolist() for p in paths], "log_prob": lp})

    return df.select(key, seq).mapInPandas(decode, f"{key} {key_type}, states array<int>, log_prob double")
