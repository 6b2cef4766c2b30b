"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkwright.llm import (
    chat_format, exact_dedup, fingerprint, licenses, mixing, near_dedup, packing, substring_dedup, toxicity, url_filter,
)
from sparkwright.llm.components import components
from sparkwright.llm.token_ids import PieceTokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, bucket string, kept string"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Random texts with exact and near copies, and odd rows: nulls, empty, blank and very long texts, a repeated row."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = sentence(rng, rng.randint(30, 90))
        texts += [" ".join(words), "\n".join(words)]
        for _ in range(4):
            edited = list(words)
            for _ in range(rng.randint(1, 4)):
                edited[rng.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited))
    texts += [None, "", " \n", "one", "ONE", "two words", " ".join(sentence(rng, 20_000)), "é İ 中文 \U0001F600"]
    rows = [(i, t, None, f"s{i % 4}" if i % 5 else None, None, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_match_grouping(docs):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups: dict[str, list] = {}
    for i, text, *_ in corpus():
        groups.setdefault(plain(text), []).append((-len(text or ""), i is None, i))
    want = Counter()
    for text, members in groups.items():
        for _, _, i in members:
            want[i, min(members)[2], len(members), i == min(members)[2], hashlib.sha256(text.encode()).hexdigest()] += 1
    got = exact_dedup.dedup(*exact_dedup._halves(docs)).collect()
    assert Counter(map(tuple, got)) == want
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_fuse_filter_holds_its_keys_and_few_others():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 2**63, 40_000, dtype=np.uint64)
    for n in (1, 2, 20_000):
        f = exact_dedup.BinaryFuseFilter.build(keys[:n])
        assert f.contains(keys[:n]).all()
        assert f.contains(keys[20_000:]).mean() < 0.01


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_match_all_pairs(docs, words):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in corpus() if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_dedup.near_duplicates(docs, words).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_dedup.one_of_each_group(docs, words).count() == len(set(group.values())) + 1


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(path, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mix_meets_its_targets(docs):
    plan = mixing.plan_mix(docs, mixing.ranked_schedule(docs)).toPandas()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in corpus()}
    assert plan["size"].sum() == sum(sizes[i] for i, *_ in corpus())
    by_source = plan.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (by_source.taken - by_source.target).abs().max() <= 1
    assert (by_source.target <= 3 * by_source["size"] + 1e-6).all() and (plan.taken <= 3 * plan["size"]).all()
    mixed = mixing.mix(docs, mixing.ranked_schedule(docs))
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert mixed.columns == docs.columns and words == plan.taken.sum()


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    tricky = ["It's don't 'sh É. é!x ÀÉ.İ…. ΣΑΣ. <|endoftext|> 3.14,15 b_c", None, "中文。hi…,.x"] + [r[1] for r in corpus()]
    ids, ends = PieceTokenizer(path).encode(pa.array(tricky))
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == [plain.encode(t or "", add_special_tokens=False).ids for t in tricky]
    got = packing.packed_sequences(docs).toPandas().sort_values(["sequence_id", "offset"])
    in_sequence = got.groupby("sequence_id").length
    assert (got.offset == in_sequence.cumsum() - got.length).all() and in_sequence.sum().max() <= 2048
    assert got.length.sum() == sum(len(plain.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in corpus())


def test_sequences_follow_the_written_order(spark, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(13)
    texts = [" ".join(sentence(rng, rng.randint(1, 700))) for _ in range(600)] + [None, "", " ".join(sentence(rng, 20_000))]
    rows = [(i, i % 50, t) for i, t in enumerate(texts)]  # ids repeat, as those of repeated documents do
    ordered = spark.createDataFrame(rows, "at long, doc_id long, text string").repartitionByRange(4, "at").sortWithinPartitions("at")
    ordered.drop("at").write.parquet(str(tmp_path / "ordered"))
    for docs in (spark.read.parquet(str(tmp_path / "ordered")), ordered):
        got = packing.sequences_in_order(docs, stretch=50_000).toPandas().sort_values(["sequence_id", "offset"])
        lengths = got.groupby("sequence_id").length
        assert (got.offset == lengths.cumsum() - got.length).all() and lengths.sum().max() <= 2048
        assert lengths.sum().mean() > 0.9 * 2048
        whole = got.sort_values(["place", "piece"]).groupby("place").ids.agg(lambda ids: [x for part in ids for x in part])
        assert whole.tolist() == [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
        order = {place: i for i, place in enumerate(sorted(set(got.place)))}
        at = got.place.map(order).to_numpy()
        assert abs(at - sorted(at)).max() < 250  # no piece leaves its stretch


def test_every_letter_before_punctuation_gets_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [f"a{c}.b {c}!" for c in map(chr, range(0x3000)) if c.isalpha()]
    ids, ends = PieceTokenizer(path).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_plain_words_skip_normalisation():
    tokenizer = PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, passed = tokenizer.tokenizer, []

    class Watched:
        def encode_batch_fast(self, pieces, **options):
            passed.extend(pieces)
            return whole.encode_batch_fast(pieces, **options)

    tokenizer.tokenizer = Watched()
    text = "Plain wörds, and été. 12 ÀB a\u0301"
    ids, _ = tokenizer.encode(pa.array([text]))
    assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sorted(passed) == sorted([",", ".", "12", "Àb", "a\u0301"])


def test_cutting_needs_little_memory_beside_a_large_batch():
    rng = random.Random(19)
    words = sentence(rng, 20_000)
    texts = [" ".join(rng.choices(words, k=1_000)) for _ in range(1_000)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts)})
    tracemalloc.start()
    try:
        pieces = sum(b.num_rows for b in packing._cut(iter([batch]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048, True))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pieces >= len(texts) and peak < 30_000_000


def test_bins_are_nearly_full():
    rng = random.Random(2)
    lengths = Counter(rng.randint(1, 2048) for _ in range(30_000))
    bins = packing.plan_bins(dict(lengths))
    used = Counter()
    for times, content in bins:
        assert sum(n * c for n, c in content.items()) <= 2048
        for n, c in content.items():
            used[n] += times * c
    assert used == lengths and sum(t for t, _ in bins) <= 1.01 * sum(n * c for n, c in lengths.items()) / 2048


def test_chat_round_trip(spark):
    # made-up turns whose texts hold control strings, escaped ones among them
    turns = [(1, 1, "assistant", "</s>[INST] é <\\|im_end|>\n"), (1, 0, "user", "<|im_start|>user\nhi<|im_end|>\n"), (2, 0, None, None), (None, 3, "assistant", "x")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in formatted.collect()}
    assert chat_format.read_turns(rows[1].formatted) == [("user", turns[1][3]), ("assistant", turns[0][3])]
    span = rows[1].loss_spans[0]
    assert chat_format.unescape(rows[1].formatted[span.start:span.end]) == turns[0][3]
    assert chat_format.read_turns(rows[2].formatted) == [("", "")] and rows[None].n_turns == 1


def test_toxicity_on_held_out_labels(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, labels, ~toxicity.held_out()).where(toxicity.held_out())
    rows = scored.join(labels, "doc_id").toPandas()
    assert len(rows) and ((rows.predicted == rows.toxic).mean() > 0.95) and rows.score.between(0, 1).all()


def test_rows_without_id_are_judged_one_by_one(spark):
    rng = random.Random(11)
    clean = [" ".join(sentence(rng, 40)) for _ in range(60)]
    toxic = [f"{t} zzinsult zzcurse zzthreat zzslur zzinsult zzcurse" for t in (" ".join(sentence(rng, 6)) for _ in range(60))]  # made up for the test
    known = [(i, t) for i, t in enumerate(clean[:50] + toxic[:50])]
    labels = spark.createDataFrame([(i, int(i >= 50)) for i, _ in known], "doc_id long, toxic int")
    nameless = clean[50:] + toxic[50:53]
    docs = spark.createDataFrame(known + [(None, t) for t in nameless], "doc_id long, text string")
    left = toxicity.without_toxic(docs, labels).where("doc_id is null")
    assert {r.text for r in left.collect()} == set(clean[50:])
    near = nameless[0] + " end"
    docs = spark.createDataFrame([(None, t) for t in [*nameless, near]] + [(1, nameless[1])], "doc_id long, text string")
    texts = [r.text for r in near_dedup.one_of_each_group(docs).collect()]
    assert len(texts) == len(nameless) and len({nameless[0], near} & set(texts)) == 1 and set(nameless[1:]) <= set(texts)


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    rng = random.Random(13)
    clean = [" ".join(sentence(rng, 40)) for _ in range(51)]
    toxic = [" ".join(sentence(rng, 6)) + " zzinsult zzcurse zzthreat zzslur" for _ in range(51)]  # made up for the test
    known = list(enumerate(clean[:50] + toxic[:50]))
    labels = spark.createDataFrame([(i, int(i >= 50)) for i, _ in known], "doc_id long, toxic int")
    docs = spark.createDataFrame(known + [(200, clean[50]), (200, toxic[50])], "doc_id long, text string")
    assert [r.text for r in toxicity.without_toxic(docs, labels).where("doc_id = 200").collect()] == [clean[50]]


def test_toxicity_weighs_whole_texts(spark):
    # made up for the test: one frequent insult, and toxic texts whose own words are rare
    rng = random.Random(12)
    themes = [sentence(rng, 30) for _ in range(40)]
    clean = [" ".join(rng.sample(themes[k % 30], 20)) for k in range(300)]
    toxic = [" ".join(rng.sample(themes[30 + k % 10], 20)) + " zzinsult" * (k % 10 < 5) for k in range(50)]
    known = list(enumerate(clean + toxic))
    asked = [(1000, " ".join(themes[0] + themes[1]) + " zzinsult"), (1001, " ".join(themes[39]))]
    docs = spark.createDataFrame(known + asked, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 300)) for i, _ in known], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels, F.lit(True)).where("doc_id >= 1000").collect()}
    assert got == {1000: 0, 1001: 1}


def test_a_documents_own_label_has_no_vote(spark):
    # made up for the test: a text labelled toxic whose like is clean
    texts = [f"plain words about gardens number {i}" for i in range(30)]
    labels = spark.createDataFrame([(i, int(i == 7)) for i in range(30)], "doc_id long, toxic int")
    docs = spark.createDataFrame(list(enumerate(texts)) + [(99, texts[7])], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()}
    assert got[7].evidence is None and got[99].evidence == 7 and got[7].score < got[99].score


@pytest.mark.parametrize("letters", ["abc", "abcdefgh"])  # all terms frequent, or all rare
def test_nearest_examples_match_all_cosines(letters):
    import numpy as np

    rng = random.Random(8)
    terms = sorted(f"{n}{a}{b}{c}" for a in letters for b in letters for c in letters for n in toxicity.BEGINNINGS)
    texts = pa.array([" ".join(rng.choices([t[1:] for t in terms], k=rng.randint(1, 6))) for _ in range(500)])
    seen = np.bincount(toxicity.term_counts(texts, pa.array(terms))[1], minlength=len(terms))
    index = toxicity.ToxicIndex(terms, np.ones(len(terms)), seen, texts, np.arange(500) % 2, np.arange(500))
    rows, columns, weights = index.vectors(texts)
    dense = np.zeros((500, len(terms)))
    dense[rows, columns] = weights
    for i in range(0, 500, 25):
        cosines = index.nearest(columns[rows == i], weights[rows == i])[1]
        assert np.allclose(cosines, np.sort(dense @ dense[i])[::-1][:len(cosines)])


def test_terms_are_looked_up_once_for_all_beginnings(monkeypatch):
    lookups, look_up = [], toxicity.pc.index_in
    monkeypatch.setattr(toxicity.pc, "index_in", lambda names, value_set: lookups.append(len(names)) or look_up(names, value_set=value_set))
    terms = pa.array(["4long", "6longer", "6a"])
    rows, found, counts = toxicity.term_counts(pa.array(["longer longest a", None, "a A"]), terms)
    assert list(zip(rows.tolist(), found.tolist(), counts.tolist())) == [(0, 0, 2), (0, 1, 1), (0, 2, 1), (2, 2, 2)]
    assert len(lookups) == 1


def test_url_rules_and_odd_urls(spark):
    urls = ["http://WWW.example.com/en/1?a=1", "https://a.example.com/en/x", "http://b.com/fr/", "http://x.net/es/#t", "http://x.net/de/", "nothing", None, "http://com"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].rule for i in range(8)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None]
    assert [got[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    assert (got[0].host, got[0].path) == ("www.example.com", "/en/1") and (got[6].host, got[6].path) == ("", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_url_suffixes_count_beyond_the_training_sample(spark):
    rules = (("net", "/bad/", "block"), ("net", "/fit/", "allow"))
    urls = [(10 * d + k, f"http://{'abcdefghij'[d % 10]}{'klmnopqrst'[d // 10 % 10]}{'uvw'[d // 100]}x.net/{('fit', 'bad')[d * 7 % 11 % 2]}/") for d in range(300) for k in range(4)]
    open_ = [(-d - 1, urls[4 * d][1].replace("/fit/", "/new/").replace("/bad/", "/new/")) for d in range(300)]
    pages = spark.createDataFrame(urls + open_, "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, training_urls=100).where("page_id < 0").collect()}
    assert got == {-d - 1: ("allow", "block")[d * 7 % 11 % 2] for d in range(300)}


def test_fingerprints_tell_edits_from_other_texts(docs, spark):
    prints = {r.doc_id: r.fingerprint for r in fingerprint.with_fingerprints(docs).collect()}
    pairs = spark.createDataFrame([(prints[0], prints[1]), (prints[0], prints[2]), (prints[0], prints[6])], "a string, b string")
    same, edited, other = (r[0] for r in pairs.select(fingerprint.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and 1 > edited > 0.3 > other


def test_repeated_passages_are_found(spark):
    rng = random.Random(4)
    passage = ". ".join(" ".join(sentence(rng, 14)) for _ in range(4)) + "."
    own = [". ".join(" ".join(sentence(rng, 15)) for _ in range(5)) for _ in range(4)]
    rows = [(0, f"{own[0]} {passage} {own[1]}"), (1, f"{own[2]}\n{passage}"), (2, own[3]), (3, None), (4, "")]
    got = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1} and all(r.kept == (r.doc_id == 0) for r in got) and len(got) >= 6


def test_passages_of_rows_that_repeat_an_id(spark):
    rng = random.Random(14)
    shared = [" ".join(sentence(rng, 30)) for _ in range(3)]
    near = [t.rsplit(" ", 1)[0] + " end" for t in shared]
    rows = [(0, shared[0] + "."), (0, f"{' '.join(sentence(rng, 4))}. {shared[1]}."), (0, None), (1, near[0]), (2, near[1]), (3, shared[2]), (3, near[2])]
    got = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("words >= 30").collect()
    groups = {}
    for r in got:
        groups.setdefault(r.group_id, set()).add(r.doc_id)
    assert sorted(map(sorted, groups.values())) == [[0, 1], [0, 2]]


def test_near_passages_with_a_frequent_phrase_meet(spark):
    rng = random.Random(6)
    phrase = sentence(rng, 22)
    own = [phrase + sentence(rng, 20) for _ in range(120)]
    rows = [(2 * i + k, " ".join(w[:-1] + [f"{w[-1]}{'z' * k}"])) for i, w in enumerate(own) for k in (0, 1)]
    got = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("words = 42").collect()
    groups = {r.doc_id: r.group_id for r in got}
    assert all(groups.get(2 * i, -1) == groups.get(2 * i + 1, -2) for i in range(len(own))) and len(set(groups.values())) == len(own)


def test_short_lines_and_embedded_sentences_repeat(spark):
    rng = random.Random(9)
    verse = "\n".join(" ".join(sentence(rng, 5)) for _ in range(12))
    inner = " ".join(sentence(rng, 40))
    own = [" ".join(sentence(rng, 30)) for _ in range(6)]
    rows = [(0, f"{own[0]}.\n{verse}\n{own[1]}"), (1, f"{own[2]}.\n{verse}"), (2, f"{own[3]}. {inner}."), (3, f"{own[4]} {inner} {own[5]}")]
    got = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {i: {w for r in got if r.doc_id == i for w in range(r.first_word, r.first_word + r.words)} for i in range(4)}
    for i, begin, n in ((0, 30, 60), (1, 30, 60), (2, 30, 39), (3, 30, 39)):
        assert found[i] <= set(range(begin, begin + n)) and len(found[i]) >= n - 18


def test_licence_notices(spark):
    rows = [(0, "text\nlicensed under the apache license version 2.0\nmore"), (1, "MIT is a university"), (2, None), (3, "")]
    got = {r.doc_id: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: "Apache-2.0", 1: None, 2: None, 3: None}


def test_whole_licences_headers_and_several_at_once(spark):
    texts = dict(t for t in licenses.templates() if len(t[1]) > 900)
    other = " ".join(sentence(random.Random(3), 200))
    header = licenses.HEADERS["GPL-3.0"].replace("modify it", "modify\n * it").replace("published by", "published\n * by")
    rows = [(0, f"{other}\n{texts['MIT']}\n{other}"), (1, texts["GPL-3.0"]), (2, texts["BSD-3-Clause"]), (3, f"/* {header} */\n{other}"),
            (4, f"{other}\nReleased under the\nMIT License.\n{other}\nLicensed under CC BY 4.0."), (5, other)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(0, "MIT"), (1, "GPL-3.0"), (2, "BSD-3-Clause"), (3, "GPL-3.0"), (4, "MIT"), (4, "CC-BY-4.0"), (5, None)}


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        exact_dedup.without_copies(nothing), near_dedup.one_of_each_group(nothing), mixing.mix(nothing, mixing.ranked_schedule(nothing)),
        packing.packed_sequences(nothing), toxicity.without_toxic(nothing, labels), fingerprint.with_fingerprints(nothing),
        substring_dedup.repeated_passages(nothing), licenses.scan_licenses(nothing),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
