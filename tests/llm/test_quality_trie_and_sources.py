"""Text quality, conversation trie and source differences against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from oracle import duckdb_result, frames_match

from sparkwright.llm import conversation_trie, line_quality, source_divergence

DOCS = "doc_id long, text string, lang string, source string, n_words int, term string"


def made_up_pages(seed: int, n: int) -> list[tuple[str, int]]:
    """Invented pages: good ones are prose, bad ones mostly menus of words between bars; both kinds have short lines."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    pages = []
    for i in range(n):
        prose = [" ".join(word() for _ in range(rng.randint(6, 20))).capitalize() + "." for _ in range(rng.randint(2, 9))]
        menu = [" | ".join(word() for _ in range(rng.randint(4, 12))) for _ in range(rng.randint(2, 9))]
        bad = i % 3 == 0
        pages.append(("\n".join(menu + prose[:1] if bad else prose + [word()]), 0 if bad else 1))
    return pages


ODD_TEXTS = [None, "", " \n\t", "a b c d e f g h i j", "x " * 9, "one two three four five " * 30_000, "Ünï côde   #|# 中文\r\nline\nline\nline", "q" * 50_000]


def test_text_counts_match_their_definition(spark):
    texts = ODD_TEXTS + [text for text, _ in made_up_pages(1, 20)]
    docs = spark.createDataFrame([(i, t, None, None, 1, "x") for i, t in enumerate(texts)] + [(3, texts[3], None, None, 1, "x")], DOCS).repartition(3)
    want = Counter()
    for i, text in [*enumerate(texts), (3, texts[3])]:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed, not failed] += 1
    got = line_quality.judge_documents(docs, None).drop("content_share").collect()
    assert Counter(map(tuple, got)) == want


def test_decoding_finds_the_best_of_all_state_sequences():
    rng = np.random.default_rng(3)
    field = line_quality.LineField(rng.normal(size=4), rng.normal(size=(2, 2)))
    lengths = np.array([1, 6, 0, 3, 6])
    features = rng.normal(size=(int(lengths.sum()), 4))
    got, begin = field.decode(features, lengths), 0
    for n in lengths:
        scores = features[begin:begin + n] @ field.weights
        value = lambda s: sum(scores[t] * x for t, x in enumerate(s)) + sum(field.moves[a, b] for a, b in zip(s, s[1:]))
        assert tuple(got[begin:begin + n]) == max(itertools.product((0, 1), repeat=int(n)), key=value)
        begin += n


def test_marginals_match_all_state_sequences():
    rng = np.random.default_rng(4)
    scores, moves = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    chance, pairs = line_quality._marginals(scores, np.exp(moves), [np.array([t]) for t in range(4)])
    weight = {s: np.exp(sum(scores[t, x] for t, x in enumerate(s)) + sum(moves[a, b] for a, b in zip(s, s[1:]))) for s in itertools.product((0, 1), repeat=4)}
    total = sum(weight.values())
    assert np.allclose(chance, [sum(w for s, w in weight.items() if s[t]) / total for t in range(4)])
    assert np.allclose(pairs, [[sum(w * sum((x, y) == (a, b) for x, y in zip(s, s[1:])) for s, w in weight.items()) / total for b in (0, 1)] for a in (0, 1)])


def test_line_field_tells_unseen_pages_apart(spark):
    pages = made_up_pages(5, 300)
    docs = spark.createDataFrame([(i, t, None, None, 1, "x") for i, (t, _) in enumerate(pages)], DOCS)
    labels = spark.createDataFrame([(i, q, 0) for i, (_, q) in enumerate(pages) if i < 150] + [(0, None, 0), (9_999, 1, 0)], "doc_id long, quality int, toxic int")
    field = line_quality.fit_line_field(docs, labels)
    kept = {r.doc_id: r.kept for r in line_quality.judge_documents(docs, field).where("not base_failed").collect()}
    unseen = [kept[i] == bool(q) for i, (_, q) in enumerate(pages) if i >= 150 and i in kept]
    assert len(unseen) > 100 and np.mean(unseen) > 0.95
    assert line_quality.fit_line_field(docs, labels.where("quality = 1")) is None
    assert line_quality.judge_documents(docs.limit(0), field).count() == 0


def trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = sum(saved[p] for p in children[path]) + (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
    ends = lambda path: ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
    return Counter((
        min(m), len(path), min(members[path[:-1]]) if path else None, len(m), len(children[path]), leaves[path], saved[path],
        hashlib.sha256(ends(path).encode()).hexdigest()) for path, m in members.items())


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_trie_matches_brute_force(spark, block_turns):
    rng = random.Random(6)
    said = [("user", "hi"), ("assistant", "né"), ("user", ""), ("", "hi"), ("assistant", "a long reply " * 5)]
    conversations = {c: [said[min(4, int(rng.expovariate(1)))] for _ in range(rng.randint(0, 9))] for c in range(-20, 150)}
    conversations |= {c: said * 4 for c in range(200, 260)}  # many copies of one conversation
    conversations |= {300: said * 30, 301: said * 30 + [("user", "more")]}
    rows = [(c, t if t else None, r or None, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody", "x")], "conv_id long, turn int, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie.conversation_trie(turns, ids, block_turns)
    assert Counter(map(tuple, got.collect())) == trie(conversations)


def test_trie_orders_ties_and_repeated_rows_and_may_be_empty(spark):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(1, 2, "b", "y"), (1, 2, "a", "z"), (1, 2, "a", "z"), (1, None, "c", "x")], schema)
    got = conversation_trie.conversation_trie(turns).collect()
    assert Counter(map(tuple, got)) == trie({1: [("c", "x"), ("a", "z"), ("a", "z"), ("b", "y")]})
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0


def test_lists_of_ends_are_hashed_in_parts():
    import pyarrow as pa

    key = lambda d: {"depth": d, "a": 1, "b": 2}
    rows = [(key(1), "1,2"), (key(1), "3"), (key(2), "4"), (key(3), "5"), (key(3), "6")]
    batches = [pa.RecordBatch.from_pylist([{"node": n, "ids": i} for n, i in part]) for part in (rows[:1], rows[1:4], rows[4:])]
    got = [row for b in conversation_trie._hash_lists(iter(batches)) for row in b.to_pylist()]
    assert {r["depth"]: r["ends_sha256"] for r in got} == {d: hashlib.sha256(t.encode()).hexdigest() for d, t in ((1, "1,2,3"), (2, "4"), (3, "5,6"))}


def test_source_differences_match_sql(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    words = ["The", "the", "über", "ÜBER", "中文", "it's", "x1y", "rare", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", None, "c", "B"]), 1, "x") for i in range(120)]
    rows += [(500, None, "fr", "a", 1, "x"), (501, "only here", "fr", "b", 1, "x"), (502, "alone", "xx", "z", 1, "x"), (503, "the " * 200_000, "en", "a", 1, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, DOCS)
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    want = duckdb_result(source_divergence.SOURCE_DIVERGENCE_SQL, str(tmp_path))
    monkeypatch.setattr(source_divergence, "ROWS_PER_SLICE", 40)  # several slices and blocks of terms
    monkeypatch.setattr(source_divergence, "CELLS", 30)
    got = source_divergence.source_divergence(docs.repartition(3)).toPandas()
    assert frames_match(got, want) is None
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_source_differences_of_given_documents_match_sql(spark, odd_dir):
    got = source_divergence.document_source_divergence(spark, odd_dir).toPandas()
    assert frames_match(got, duckdb_result(source_divergence.SOURCE_DIVERGENCE_SQL, odd_dir)) is None
