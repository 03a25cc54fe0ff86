"""Byte-level BPE encoding by a lazily built finite-state transducer, and streaming decoding.

A byte string's BPE tokens are the one split in which every two neighbours are what BPE makes of their
joined bytes.  So the last token of each prefix follows from the prefix before it, and reading a byte
changes only a short tail.  A state of the transducer is that tail: the bytes read since the last token
emitted, the token before them, and the last token of each prefix.  Once a tail has ``LOOKAHEAD`` bytes,
reading emits the tokens that every possible continuation shares; the wait is bounded by that and the
longest token.  States and transitions are made when first met and then looked up.

Decoding feeds the tokens' bytes through an incremental UTF-8 decoder, so a character may be spread over
several tokens.  Null texts encode to no tokens.  Repeated rows are encoded once per row.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sectorscope.llm.arrow import in_slices, only
from sectorscope.llm.tokens import SPLIT

MAX_PIECES = 400_000
MAX_STATES = 200_000
LOOKAHEAD = 24  # bytes
NEVER = 1 << 40
START = (-1, b"", ())
ENCODED_SCHEMA = "doc_id long, ids array<int>"
DECODED_SCHEMA = "doc_id long, ids array<int>, text string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeTransducer:
    """Encodes one piece of text (merges never cross pieces)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.edges: dict[int, dict[bytes, list]] = {0: {}, -1: {}}
        self.forget()

    def forget(self) -> None:
        self.states = [START]
        self.numbers = {START: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merged(self, data: bytes, until: int = 1) -> list[bytes]:
        """BPE by its definition: merge the neighbours of lowest rank, the leftmost first, down to ``until`` parts."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at one edge of ``token`` while it is merged: each part, and the rank of the merge that ends it."""
        found = self.edges[side].get(token)
        if found is None:
            inner = self.edge(self.merged(token, until=2)[side], side) if len(token) > 1 else []
            found = inner[:-1] + [(part, self.ranks[token]) for part, _ in inner[-1:]] + [(token, NEVER)]
            self.edges[side][token] = found
        return found

    def stand_together(self, left: int, right: int) -> bool:
        """Whether BPE splits the two tokens' joined bytes into just these tokens: no merge crosses their border."""
        found = self.neighbours.get((left, right))
        if found is None:
            if len(self.neighbours) > 4 * MAX_STATES:
                self.neighbours.clear()
            ours, theirs = self.edge(self.token[left], -1), self.edge(self.token[right], 0)
            i = j = 0
            while True:
                (a, a_ends), (b, b_ends) = ours[i], theirs[j]
                across = self.ranks.get(a + b, NEVER)
                found = across == NEVER or across >= a_ends or across > b_ends
                if not found or a_ends == b_ends == NEVER:
                    break
                i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)
            self.neighbours[left, right] = found
        return found

    def read(self, state: tuple, byte: int) -> tuple[tuple, tuple[int, ...]]:
        """The state after one more byte, and the tokens that no continuation can change any more."""
        before, tail, lasts = state
        tail += bytes([byte])
        for start, left in enumerate((before, *lasts)):
            if left is not None and (token := self.ranks.get(tail[start:])) is not None and (left < 0 or self.stand_together(left, token)):
                lasts += (token,)
                break
        else:
            raise ValueError("the ranks hold no token for a single byte")
        size = len(tail)
        if size < LOOKAHEAD:
            return (before, tail, lasts), ()
        # Where a later token may still begin; every other prefix no longer matters.
        alive = [n for n in range(size + 1) if n == size or tail[n:] in self.openings]
        paths = [self.path(lasts, end) for end in alive]
        fixed = max(set(paths[0]).intersection(*paths[1:]), default=0)
        done = self.tokens_up_to(lasts, fixed)
        used = set().union(*paths)
        kept = tuple(lasts[n - 1] if n in used else None for n in range(fixed + 1, size + 1))
        return (done[-1] if done else before, tail[fixed:], kept), tuple(done)

    def path(self, lasts: tuple, end: int) -> list[int]:
        """Token boundaries of the prefix that ends at ``end``, last first, without 0."""
        found = []
        while end > 0:
            found.append(end)
            end -= len(self.token[lasts[end - 1]])
        return found

    def tokens_up_to(self, lasts: tuple, end: int) -> list[int]:
        return [lasts[n - 1] for n in reversed(self.path(lasts, end))]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > MAX_STATES:
            self.forget()
        state, out = 0, []
        for byte in piece:
            move = self.moves.get(state << 8 | byte)
            if move is None:
                after, done = self.read(self.states[state], byte)
                number = self.numbers.setdefault(after, len(self.states))
                if number == len(self.states):
                    self.states.append(after)
                move = self.moves[state << 8 | byte] = (number, done)
            state = move[0]
            out += move[1]
        _, tail, lasts = self.states[state]
        return out + self.tokens_up_to(lasts, len(tail))


def encoding(ranks_file: str, split: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, pieces_of = MergeTransducer(read_ranks(ranks_file)), regex.compile(split).findall
        known: dict[str, bytes] = {}
        for batch in in_slices(batches):
            cells = []
            for text in batch.column("text").to_pylist():
                pieces = pieces_of(text or "")
                if len(known) > MAX_PIECES:
                    known.clear()
                for piece in set(pieces).difference(known):
                    ids = transducer.encode(piece.encode())
                    known[piece] = struct.pack(f"{len(ids)}i", *ids)
                cells.append(b"".join([known[p] for p in pieces]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), id_lists(cells)], names=["doc_id", "ids"])

    return run


def id_lists(cells: list[bytes]) -> pa.ListArray:
    """Ids given as packed 32-bit integers, as an Arrow column of lists."""
    ends = np.cumsum([0] + [len(c) // 4 for c in cells]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(cells), np.int32)))


class StreamDecoder:
    """Text of a stream of ids; bytes of an unfinished character wait for the next ids."""

    def __init__(self, token: dict[int, bytes]):
        self.token = token
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.token.__getitem__, ids)), final)


def decoding(ranks_file: str, block: int = 65536):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in read_ranks(ranks_file).items()}
        for batch in in_slices(batches):
            texts, ids = [], batch.column("ids")
            flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).tolist()
            for start, end in zip(ends, ends[1:]):
                decoder = StreamDecoder(token)
                parts = [decoder.feed(flat[i : min(i + block, end)].tolist()) for i in range(start, end, block)]
                texts.append("".join([*parts, decoder.feed((), final=True)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"]
            )

    return run


def encode_documents(docs: DataFrame, ranks_file: str, split: str = SPLIT) -> DataFrame:
    """``doc_id, ids``: the ids of every document's whole text, control strings taken as ordinary text."""
    return only(docs, "doc_id", "text").mapInArrow(encoding(ranks_file, split), ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, ids, text``: the text that each list of ids stands for."""
    return only(encoded, "doc_id", "ids").mapInArrow(decoding(ranks_file), DECODED_SCHEMA)
