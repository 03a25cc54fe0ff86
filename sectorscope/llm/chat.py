"""Chat formatting: whole conversations as token ids with a loss mask aligned to the assistants' texts.

A conversation is rendered as ``<|turn|>role<|says|>text<|end|>`` per turn.  The three markers are tokens
of their own, so no token crosses a turn's border.  Control strings inside texts, those of this template
and of other common ones, get a backslash behind their first character, and backslashes are doubled;
``unescape`` restores the text exactly.  Each conversation is encoded once, with offsets; the tokens of
an assistant's text are found by binary search of the text's borders among the tokens' offsets.

Turns are ordered by ``turn``, then role and text; nulls come first.  A null role or text is empty, and a
repeated row is a turn of its own.  A null ``conv_id`` is a conversation too.  Rows reach their task by
conversation and are sorted there on disk if need be; one conversation at a time is held in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer, processors

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
CONTROL = re.compile(r"\\|<\||</?s>|<</?SYS>>|\[/?INST\]")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
LEARNED_ROLE = "assistant"
FORMATTED_SCHEMA = "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"

READ_BACK_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where in it the texts to be learned stand."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the tokens inside one of the sorted ``spans``."""
    if not spans:
        return np.zeros(len(starts), bool)
    lows, highs = np.array(spans).T
    first, last = np.searchsorted(ends, lows, "right"), np.searchsorted(starts, highs, "left")
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.maximum(first, last), -1)
    return np.cumsum(change[:-1]) > 0


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, unescaped."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, text = turn.removesuffix(END).split(SAYS)
        turns.append((unescape(role), unescape(text)))
    return turns


def learned_text(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """All text under the mask, unescaped.  Tokens that share a character count it once."""
    starts, ends = starts[loss], ends[loss]
    parts, at = [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end > at:
            parts.append(formatted[max(at, start) : end])
            at = end
    return unescape("".join(parts))


def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_tokens([AddedToken(m, normalized=False) for m in (TURN, SAYS, END)])
    return tokenizer


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")])


def formatting(tokenizer_file: str, group: int = 64):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, waiting = load_tokenizer(tokenizer_file), []
        for conv_id, rows in groupby(rows_of(batches), key=lambda r: r[0]):
            formatted, spans = render([(role or "", text or "") for _, role, text in rows])
            waiting.append(encoded_row(tokenizer, conv_id, formatted, spans))
            if len(waiting) == group:
                yield formatted_batch(waiting)
                waiting = []
        if waiting:
            yield formatted_batch(waiting)

    return run


def encoded_row(tokenizer: Tokenizer, conv_id: int | None, formatted: str, spans: list[tuple[int, int]]) -> tuple:
    found = tokenizer.encode(formatted, add_special_tokens=False)
    offsets = np.array(found.offsets, np.int32).reshape(-1, 2)
    return conv_id, formatted, found.ids, offsets[:, 0], offsets[:, 1], loss_mask(spans, offsets[:, 0], offsets[:, 1])


def formatted_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
        names=["conv_id", "formatted", "ids", "starts", "ends", "loss"],
    )


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation: its formatted text, token ids, their offsets in code points, and the loss mask."""
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(formatting(tokenizer_file), FORMATTED_SCHEMA)
    )


def reading_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, formatted in enumerate(batch.column("formatted").to_pylist()):
            starts, ends, loss = [batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("starts", "ends", "loss")]
            turns, learned = parse(formatted), learned_text(formatted, starts, ends, loss)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, kinds)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *columns],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
        )


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss mask, taken from formatted conversations alone."""
    return formatted.select("conv_id", "formatted", "starts", "ends", "loss").mapInArrow(reading_back, READ_BACK_SCHEMA)
