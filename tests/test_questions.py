"""Question inputs and answer spans against plain Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from sparkwright.plans import questions
from sparkwright.sources import read_table


def split(text: str) -> list[str]:
    found, run = [], ""
    for ch in text + " ":
        if ch.isalpha() or ch.isdecimal():
            run += ch
            continue
        found += [run] if run else []
        run = ""
        found += [] if ch.isspace() else [ch]
    return found


def pairs(rows) -> set[tuple]:
    rows = [(r.conv_id, r.turn, r.role, r.text) for r in rows if None not in (r.conv_id, r.turn, r.role, r.text)]
    replies = {}
    for conv, turn, role, text in rows:
        if role == "assistant":
            replies.setdefault((conv, turn), set()).add(text)
    return {(c, t, q, p) for c, t, role, q in rows if role == "user" for p in replies.get((c, t + 1), ())}


# Chat turns made up for the test.
CHAT = [
    (1, 0, "user", "Où est l'école? A1  b@c 10% \U0001F600"), (1, 1, "assistant", "b@c l'école, A1! A1"), (1, 1, "assistant", "b@c l'école, A1! A1"),
    (1, 2, "user", "w " * 500), (1, 3, "assistant", "x"), (2, 0, "user", ""), (2, 1, "assistant", " \n"), (2, 2, "assistant", "alone"),
    (3, None, "user", "lost"), (4, 0, "user", "many?"), (4, 1, "assistant", "one"), (4, 1, "assistant", "two"),
]


@pytest.mark.parametrize("folder", ["chat", "odd_dir", "mid_dir"])
def test_inputs_and_spans(spark, folder, request):
    if folder == "chat":
        turns = spark.createDataFrame(CHAT, "conv_id long, turn int, role string, text string")
    else:
        turns = read_table(spark, request.getfixturevalue(folder), "conversations")
    want = pairs(turns.collect())
    found = questions.question_pairs(turns)
    counts = Counter(t for _, _, q, p in want for t in split(q) + split(p))
    ids = {t: i for i, t in enumerate(sorted(counts, key=lambda t: (-counts[t], t)), 3)}
    got = questions.question_inputs(found).collect()
    assert len(got) == len(want) and {tuple(r[:4]) for r in got} == want
    for r in got:
        line = [1, *(ids[t] for t in split(r.question)), 2, *(ids[t] for t in split(r.passage))]
        assert r.tokens == len(line) and r.input_ids == (line + [0] * 384)[:384] and r.input_mask == [int(i < len(line)) for i in range(384)]
    for r in questions.answer_spans(found).collect():
        asked, passage = set(split(r.question)), split(r.passage)
        sums = [0, *itertools.accumulate(2 if t in asked and (t[0].isalpha() or t[0].isdecimal()) else -1 for t in passage)]
        spans = [(sums[a] - sums[b + 1], a, b) for a in range(len(passage)) for b in range(a, len(passage))]
        if not spans:
            assert (r.start_token, r.end_token, r.score, r.answer) == (-1, -1, None, "")
            continue
        score, a, b = min(spans)
        shift = len(split(r.question)) + 2
        assert (r.start_token, r.end_token, r.score) == (a + shift, b + shift, -score)
        assert r.answer == ("" if "@" in passage[a:b + 1] else " ").join(passage[a:b + 1])
