"""Packing of tokenized documents into training sequences with a steady mixture of sources.

Every source is a queue of tokens.  A deficit round-robin fills each window of ``length`` tokens with
the sources' overall proportions: what rounding withholds from a source in one window is carried to the
next.  The carried deficit has a closed form.  The sources are the leaves of a balanced binary tree, and
whenever ``n`` tokens have come from a node, ``floor(n * left / both)`` of them came from its left half
and all others from its right half.  Neither count ever falls as ``n`` grows, so each source's own count
follows from the number of the window in as many steps as the tree has levels, and strays from its exact
share by less than a token a level.  So every task can place its own documents, knowing only token totals,
and deficits carry across windows and partitions without a sequential pass.

All tokens of all documents are placed exactly once, and only the last window may be short.  Every source
has a queue of its own, however many there are; a number for each of them goes to every task.  Null texts
count as empty and a null source is a source of its own.  A repeated ``doc_id`` is packed once per row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.arrow import in_slices
from sectorscope.llm.tokens import BytePairFile
from sectorscope.operators.ranking import global_rank
from sectorscope.operators.sizing import broadcast_if_small
from sectorscope.session import scratch_path
from sectorscope.sources.tables import write_and_reload

WINDOW = 2048
TOKEN_SCHEMA = "doc_id long, source string, part int, before long, n_tokens long, ids binary"
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def tokenizing(tokenizer_file: str, end_id: int):
    """Batches of ``doc_id, text, source`` -> token ids (two or four bytes each) and the source's tokens before in the part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairFile(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, before = TaskContext.get().partitionId(), defaultdict(int)
        for batch in in_slices(batches):
            ids = [encoder.encode(t or "") + end for t in batch.column("text").to_pylist()]
            counts = [len(i) // encoder.dtype.itemsize for i in ids]
            starts = []
            for source, n in zip(batch.column("source").to_pylist(), counts):
                starts.append(before[source])
                before[source] += n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("source"), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "source", "part", "before", "n_tokens", "ids"],
            )

    return run


def halves(ends: np.ndarray, queue: int) -> list[tuple[int, int, bool]]:
    """The nodes from the root to a queue: tokens of both halves, of the left one, and whether the queue is in that.

    ``ends`` has 0 and then each queue's last token, counted through all queues.
    """
    found, low, high = [], 0, len(ends) - 1
    while high - low > 1:
        middle = (low + high) // 2
        found.append((int(ends[high] - ends[low]), int(ends[middle] - ends[low]), queue < middle))
        low, high = (low, middle) if queue < middle else (middle, high)
    return found


def given(nodes: list[tuple[int, int, bool]], so_far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the first ``so_far`` tokens came from the queue, and how many from the queues left of it."""
    ahead = so_far * 0
    for both, left, is_left in nodes:
        first = so_far * left // both
        ahead, so_far = (ahead, first) if is_left else (ahead + first, so_far - first)
    return so_far, ahead


def turn_of(nodes: list[tuple[int, int, bool]], token):
    """How many tokens of all queues are given before the queue's ``token``: the inverse of ``given``."""
    for both, left, is_left in reversed(nodes):
        token = -(-(token + 1) * both // left) - 1 if is_left else token * both // (both - left)
    return token


def cutting(ends: np.ndarray, length: int):
    """Batches of tokenized documents with their place in their queue -> the pieces that fall into each window."""
    everything = int(ends[-1])
    exact = np.int64 if everything * everything < 2**62 else object  # Python integers where 64 bits don't suffice

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows: list[tuple] = []
            queue, at = batch.column("queue").to_numpy(), batch.column("at").to_numpy()
            sizes, docs = batch.column("n_tokens").to_numpy(), batch.column("doc_id").to_pylist()
            cells = batch.column("ids").to_pylist()
            for q in np.unique(queue).tolist():
                mine, nodes = np.flatnonzero(queue == q), halves(ends, q)
                for run_ in np.split(mine, np.flatnonzero(at[mine][1:] != (at[mine] + sizes[mine])[:-1]) + 1):
                    # Documents that follow each other in the queue, and the windows that hold their tokens.
                    lo, hi = int(at[run_[0]]), int(at[run_[-1]] + sizes[run_[-1]])
                    first, last = turn_of(nodes, lo) // length, turn_of(nodes, hi - 1) // length
                    if last - first < hi - lo:
                        windows = np.arange(first, last + 1).astype(exact)
                    else:
                        windows = np.unique(turn_of(nodes, np.arange(lo, hi).astype(exact)) // length)
                    begins, ahead = given(nodes, windows * length)
                    edges, ahead_after = given(nodes, np.minimum(windows * length + length, everything))
                    shift = (ahead_after - ahead - begins).tolist()  # from a place in the queue to one in the window
                    edges, windows = edges.astype(np.int64), windows.tolist()
                    for i in run_.tolist():
                        a, b = int(at[i]), int(at[i] + sizes[i])
                        width, cell = len(cells[i]) // int(sizes[i]), cells[i]
                        ids = np.frombuffer(cell, np.uint16 if width == 2 else np.uint32).astype("<u4").tobytes()
                        w = int(np.searchsorted(edges, a, "right"))
                        at_token = a
                        while at_token < b:
                            end = min(b, int(edges[w]))
                            if end > at_token:
                                rows.append((docs[i], at_token - a, end - at_token, b - a, windows[w],
                                             shift[w] + at_token, ids[4 * (at_token - a) : 4 * (end - a)]))
                            at_token, w = max(end, at_token), w + 1
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with their sequence and the offset in it, and the pieces' ids (little-endian, 32 bits).

    ``docs`` has ``doc_id, text, source``.  The tokenized documents are written once to the shared
    scratch folder, since a document's place depends on the token counts of all parts before its own.
    """
    spark = docs.sparkSession
    named = docs.select("doc_id", "text", F.coalesce(docs["source"].cast("string"), F.lit("\0")).alias("source"))
    tokens = write_and_reload(named.mapInArrow(tokenizing(tokenizer_file, end_id), TOKEN_SCHEMA), scratch_path(spark, "packing"))
    parts = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    queues = global_rank(parts.groupBy("source").agg(F.sum("n").alias("total")), "source")
    totals = queues.select("rank", "total").toPandas().sort_values("rank")["total"].to_numpy(np.int64)
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("source", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))
    bases = bases.join(queues.select("source", (F.col("rank") - 1).alias("queue")), "source")
    placed = tokens.join(broadcast_if_small(bases), ["source", "part"]).select(
        "doc_id", "queue", (F.col("base") + F.col("before")).alias("at"), "n_tokens", "ids"
    )
    return placed.mapInArrow(cutting(np.cumsum([0, *totals]), length), PIECE_SCHEMA)
