"""Token ids of whole texts by a word-level BPE vocabulary, fast on natural text.

The vocabulary drops white space and never joins a letter with the ASCII
punctuation after it, so a text's ids are the ids of its pieces in order. Each
distinct piece goes through the tokenizer once per task and is looked up after.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A task forgets its known pieces beyond this many, to bound its memory.
KNOWN_PIECES = 800_000
#: Letters that the vocabulary reads as a letter and a mark; the mark does join the punctuation after it.
MARKED = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isalpha() and unicodedata.category(unicodedata.normalize("NFC", c.lower())[-1])[0] == "M")
SPLIT = rf"([^\P{{L}}{MARKED}])([!-/:-@\[-`{{-~])"


#: Pieces of these letters alone are single words that no normalisation changes.
PLAIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class PieceTokenizer:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merges = self.tokenizer.model
        self.is_plain = re.compile(f"[{PLAIN}]+").fullmatch
        self.symbols = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in PLAIN}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Add new ``pieces``: ``known`` has the number of each, ``starts`` where its ids begin in ``flat``.

        Plain words go straight to the vocabulary's merges, which takes a third of the time.
        """
        plain, others = [], []
        for p in pieces:
            (plain if self.is_plain(p) else others).append(p)
        ids, sizes = array("I"), array("i")
        for p in plain:
            found = self.merges.tokenize(p if p.isascii() else p.translate(self.symbols))
            ids.extend([t.id for t in found])
            sizes.append(len(found))
        for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False):
            ids.extend(e.ids)
            sizes.append(len(e.ids))
        self.known.update(zip(plain + others, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.append(self.starts, len(self.flat) + np.cumsum(np.frombuffer(sizes, np.int32), dtype=np.int32))
        self.flat = np.append(self.flat, np.frombuffer(ids, np.uint32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): the ids of all texts one after another, and where each text's ids end."""
        spaced = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), SPLIT, r"\1 \2")
        words = pc.ascii_split_whitespace(spaced)
        ends = np.asarray(words.offsets)[1:] - words.offsets[0].as_py()
        coded = pc.dictionary_encode(words.flatten())
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        self._learn([p for p in pieces if p not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int32, len(pieces))
        found = pa.ListArray.from_arrays(pa.array(self.starts), pa.array(self.flat)).take(pa.array(numbers)).take(coded.indices)
        return found.flatten().to_numpy(), np.asarray(found.offsets)[ends]
