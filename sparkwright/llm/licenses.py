"""Find licence notices, file headers and whole licence texts in documents.

Texts are read as lower-case words, so it doesn't matter how lines are wrapped.
Every run of words is held against each template by the Dice coefficient of their
word bigrams. A run of a bigrams, c of them in a template of b, reaches d if
2c - da >= db, so the best run is the one of largest sum where each bigram adds
2 - d if the template has it and -d if not: one pass finds it. Templates of which
a text has too few bigrams are passed over. All of it is column expressions inside
the row: nothing is shuffled.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.rows import documents

#: Notices as they commonly stand in files and pages.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Released under CC0 1.0 Universal.",
}
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
#: Headers as the licences recommend them for source files.
HEADERS = {
    "Apache-2.0": _APACHE, "GPL-2.0": _GNU.format("General", 2), "GPL-3.0": _GNU.format("General", 3),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"), "LGPL-3.0": _GNU.format("Lesser General", 3),
}
DICE = 0.8
#: Characters of words, as the inside of a character class.
LETTERS = r"\p{L}\p{N}"
_WORD = re.compile(r"[^\W_]+")


def templates() -> list[tuple[str, str]]:
    """(licence, text) of all notices, headers and whole licence texts."""
    whole = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    return [*NOTICES.items(), *HEADERS.items(), *whole]


def _bigrams(text: str) -> list[tuple[str, str]]:
    words = " ".join(_WORD.findall(text)).lower().split()
    return list(zip(words, words[1:]))


def _pair(words: Column, at: Column) -> Column:
    return F.concat(F.get(words, at), F.lit(" "), F.get(words, at + 1))


def _listed(words: list[str]) -> str:
    """SQL literals; words are letters and digits only. Thousands of values are parsed far faster than passed one by one."""
    return ", ".join(f"'{w}'" for w in words)


def _best_run(found: Column, dice: float) -> Column:
    """First and last bigram (a, b) of the run of largest sum, from the ascending places that the template has."""
    state = lambda best, total, start, last, a, b: F.struct(
        best.alias("best"), total.alias("total"), start.alias("start"), last.alias("last"), a.alias("a"), b.alias("b"))

    def step(s: Column, hit: Column) -> Column:
        at = hit["at"]
        carried = s["total"] - dice * (at - s["last"] - 1)
        total = F.greatest(carried, F.lit(0.0)) + (2 - dice)
        start = F.when(carried > 0, s["start"]).otherwise(at)
        better = total > s["best"]
        return state(F.greatest(total, s["best"]), total, start, at, F.when(better, start).otherwise(s["a"]), F.when(better, at).otherwise(s["b"]))

    none, zero = F.lit(-1), F.lit(0.0)
    return F.aggregate(found, state(zero, zero, none, none, none, none), step)


def _apart(runs: Column) -> Column:
    """The runs left when of overlapping ones, and of those of one licence, the first counts."""
    clash = lambda r, t: (r["license"] == t["license"]) | ((r["b"] >= t["a"]) & (r["a"] <= t["b"]))
    return F.aggregate(runs, F.slice(runs, 1, 0), lambda taken, r: F.when(
        F.exists(taken, lambda t: clash(r, t)), taken).otherwise(F.concat(taken, F.array(r))))


def scan_licenses(docs: DataFrame, dice: float = DICE) -> DataFrame:
    """Every licence in each row of ``docs`` (doc_id, text): doc_id, license, dice, notice.

    ``notice`` is the part of the text that matches. A row with several licences gives one row for each;
    one without a match, null and empty texts included, gives one row with nulls. Repeated rows are
    scanned each; texts may be of any length.
    """
    owned = [(name, sorted({f"{a} {b}" for a, b in _bigrams(text)})) for name, text in templates()]
    known = sorted({pair for _, own in owned for pair in own})
    openers = sorted({pair.split(" ")[0] for pair in known})
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = F.split(F.lower(F.trim(F.regexp_replace("text", rf"[^{LETTERS}]+", " "))), " ")
    texts = texts.withColumn("words", words)
    places = F.array_compact(F.expr(
        f"transform(words, (w, i) -> CASE WHEN w IN ({_listed(openers)}) AND concat(w, ' ', get(words, i + 1)) IN ({_listed(known)}) THEN i END)"))
    texts = texts.withColumn("hits", F.transform(places, lambda i: F.struct(i.alias("at"), _pair(F.col("words"), i).alias("pair"))))

    # a run of Dice coefficient d has at least d / (2 - d) of the template's bigrams
    enough = lambda found, size: (2 - dice) * F.size(found) >= dice * size - 1e-9
    against = lambda name, own: F.struct(
        F.lit(name).alias("license"), F.lit(len(own)).alias("size"), F.expr(f"filter(hits, h -> h.pair IN ({_listed(own)}))").alias("found"))
    candidates = F.filter(F.array(*[against(name, own) for name, own in owned]), lambda c: enough(c["found"], c["size"]))
    texts = texts.withColumn("candidates", F.when(enough(F.col("hits"), min(len(own) for _, own in owned)), candidates))
    texts = texts.withColumn("runs", F.transform("candidates", lambda c: F.struct(c.alias("of"), _best_run(c["found"], dice).alias("run"))))

    def scored(r: Column) -> Column:
        a, b = r["run"]["a"], r["run"]["b"]
        held = F.size(F.array_distinct(F.transform(F.sequence(a, b), lambda i: _pair(F.col("words"), i))))
        inside = F.filter(r["of"]["found"], lambda h: h["at"].between(a, b))
        common = F.size(F.array_distinct(F.transform(inside, lambda h: h["pair"])))
        return F.struct(common.alias("common"), (2 * common / (held + r["of"]["size"])).alias("dice"), r["of"]["license"].alias("license"), a.alias("a"), b.alias("b"))

    texts = texts.withColumn("scored", F.sort_array(F.filter(F.transform("runs", scored), lambda r: r["dice"] >= dice), asc=False))
    found = texts.select("doc_id", "text", F.inline_outer(_apart(F.col("scored"))))
    spelled = F.regexp_extract_all("text", F.lit(rf"[{LETTERS}]+[^{LETTERS}]*"), F.lit(0))
    notice = F.regexp_replace(F.array_join(F.slice(spelled, F.col("a") + 1, F.col("b") - F.col("a") + 2), ""), rf"[^{LETTERS}]+$", "")
    return found.select("doc_id", "license", "dice", F.when(F.col("license").isNotNull(), notice).alias("notice"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences of every document, if it has any."""
    return scan_licenses(documents(spark, data_dir))
