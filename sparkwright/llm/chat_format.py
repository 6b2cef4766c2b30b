"""Format conversations for chat training, and read them back.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings of
this and other common templates that occur inside a role or text get a backslash
after their first character, one more if some are there already, so no text can
pose as a marker and every text can be restored. The loss mask covers the
assistant's texts.

A batch of turns is assembled as columns of bytes: segment lengths and their
running sums say where each header, role and text goes, and all of them are
copied into one buffer that the Arrow result uses as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparkwright.llm.word_hashes import text_slices

START, MIDDLE, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
#: Strings that chat templates use as markers.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)

FORMATTED = "conv_id long, n_turns long, formatted string, loss_spans array<struct<start:long,end:long>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), rf"([<\[])(\\*)({_TAILS})", r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*)({_TAILS})", r"\1\2\3", text)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, length of each)."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], np.diff(offsets)


def assemble(turns: pa.RecordBatch) -> pa.RecordBatch:
    """Whole conversations (conv_id, role, text; turns in order, conversations together) as formatted rows."""
    roles, role_sizes = _bytes(pc.replace_substring(escape(turns.column("role")), "\n", " "))
    texts, text_sizes = _bytes(escape(turns.column("text")))
    fixed = [np.full(turns.num_rows, len(x)) for x in (START, MIDDLE, END)]
    lengths = np.stack([fixed[0], role_sizes, fixed[1], text_sizes, fixed[2]], 1)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for k, marker in ((0, START), (2, MIDDLE), (4, END)):
        out[starts[:, k, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    for k, data, sizes in ((1, roles, role_sizes), (3, texts, text_sizes)):
        out[np.repeat(starts[:, k] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(data))] = data

    ids = turns.column("conv_id")
    keys = pc.fill_null(ids, -2**63).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    bounds = np.append(starts[first, 0], len(out)).astype(np.int64)
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(out)])
    points = np.append(0, np.cumsum((out & 0xC0) != 0x80))  # code points before each byte
    answers = np.flatnonzero(pc.fill_null(pc.equal(turns.column("role"), "assistant"), False).to_numpy(zero_copy_only=False))
    base = points[bounds[np.searchsorted(first, answers, "right") - 1]]
    spans = pa.StructArray.from_arrays([pa.array(points[starts[answers, 3]] - base), pa.array(points[ends[answers, 3]] - base)], ["start", "end"])
    per_conversation = pa.array(np.append(np.searchsorted(answers, first), len(answers)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), pa.array(np.diff(np.append(first, turns.num_rows))), formatted.cast(pa.string()), pa.ListArray.from_arrays(per_conversation, spans)],
        ["conv_id", "n_turns", "formatted", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text), its rows in order of turn.

    Returns conv_id, n_turns, formatted and loss_spans (code points of ``formatted`` that are trained on).
    Equal turn numbers are ordered by role and text; null texts and roles are empty; rows without conv_id
    form one conversation. A task holds one conversation at a time besides its current batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for part in text_slices(batch, "text"):
                keys = pc.fill_null(part.column("conv_id"), -2**63).to_numpy(zero_copy_only=False)
                last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])  # its rows may go on in the next batch
                if held and last == 0 and pc.fill_null(held[-1].column("conv_id"), -2**63)[-1].as_py() == keys[0]:
                    held.append(part)
                    continue
                yield from whole([*held, part.slice(0, last)])
                held = [part.slice(last)]
        yield from whole(held)

    def whole(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(parts) if parts else None
        if rows is not None and rows.num_rows:
            yield assemble(rows)

    order = ["conv_id", "turn", "role", "text"]
    rows = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "cast(role as string) role", "cast(text as string) text")
    return rows.repartition("conv_id").sortWithinPartitions(*order).drop("turn").mapInArrow(run, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say when read back, to compare with their source.

    turns_sha256 covers role, line feed, text, line feed of every turn; loss_sha256 and loss_chars the
    restored texts under the loss mask.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                turns = read_turns(text)
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
            columns = [pa.array(c) for c in zip(*rows)]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
