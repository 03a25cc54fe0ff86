"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent layers, one reading forward and one backward, label every byte of a text with a
language; a document's probabilities are the mean over its bytes.  The network is written in numpy and
taught by backpropagation through time on passages of labelled documents: ``PASSAGES`` of each language
at most, drawn by a hash of ``doc_id`` from all labelled documents.  Whole texts are labelled, in windows
of ``WINDOW`` bytes, each read from both its ends.

A null text, or one without a letter, is ``und`` with score 0.  When nothing is labelled, all texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.arrow import in_slices, only

PASSAGES = 1500
WINDOW = 64
UNITS = 8
STEPS = 300
BATCH = 96
UNKNOWN = "und"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LETTER = regex.compile(r"\p{L}")
PREDICTED_SCHEMA = "doc_id long, lang_pred string, score double"


class Network(NamedTuple):
    """Weights of both directions; the three gates (update, reset, new state) lie side by side."""

    languages: list[str]
    inputs: np.ndarray  # direction, byte, 3 * units
    states: np.ndarray  # direction, units, 3 * units
    outputs: np.ndarray  # 2 * units + 1, languages


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Written into ``x`` itself."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def read_forward(text: np.ndarray, inputs: np.ndarray, states: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte of ``text`` (time, batch) -> (time, batch, units)."""
    units = len(states)
    # A table for each gate, so that every step works on unbroken memory.
    of_update, of_reset, of_new = [np.ascontiguousarray(w) for w in np.split(inputs, 3, axis=1)]
    to_update, to_reset, to_new = [np.ascontiguousarray(w) for w in np.split(states, 3, axis=1)]
    h = np.zeros((text.shape[1], units), np.float32)
    out = np.empty((*text.shape, units), np.float32)
    for t, column in enumerate(text):
        update = sigmoid(of_update.take(column, axis=0) + h @ to_update)
        reset = sigmoid(of_reset.take(column, axis=0) + h @ to_reset)
        s = h @ to_new
        new = np.tanh(of_new.take(column, axis=0) + reset * s)
        if keep is not None:
            keep.append((column, h, update, reset, new, s))
        h = new + update * (h - new)
        out[t] = h
    return out


def back_through_time(kept: list, wanted: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and state weights, from the gradients ``wanted`` of every state."""
    units = len(states)
    d_states, d_h, of_bytes = np.zeros_like(states), 0, []
    for (column, h, update, reset, new, s), want in zip(reversed(kept), wanted[::-1]):
        d_h = d_h + want
        d_new = d_h * (1 - update) * (1 - new**2)
        d_update = d_h * (h - new) * update * (1 - update)
        d_reset = d_new * s * reset * (1 - reset)
        of_bytes.append(np.concatenate([d_update, d_reset, d_new], axis=1))
        d_s = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        d_states += h.T @ d_s
        d_h = d_h * update + d_s @ states.T
    read = np.concatenate([step[0] for step in reversed(kept)])
    order = np.argsort(read, kind="stable")
    seen, first = np.unique(read[order], return_index=True)
    d_inputs = np.zeros((256, 3 * units), np.float32)
    d_inputs[seen] = np.add.reduceat(np.concatenate(of_bytes)[order], first)
    return d_inputs, d_states


def probabilities(both: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    scores = both @ outputs[:-1] + outputs[-1]
    scores -= reduce(np.maximum, np.moveaxis(scores, -1, 0))[..., None]
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[-1], scores.dtype))[..., None]
    return scores


def states_of(text: np.ndarray, net: Network, keep: tuple[list, list] | None = None) -> np.ndarray:
    ahead = read_forward(text, net.inputs[0], net.states[0], keep and keep[0])
    back = read_forward(text[::-1], net.inputs[1], net.states[1], keep and keep[1])[::-1]
    return np.concatenate([ahead, back], axis=2)


def train(passages: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 7) -> Network:
    """Cross-entropy at every position, minimized by Adam."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    shapes = [(2, 256, 3 * UNITS), (2, UNITS, 3 * UNITS), (2 * UNITS + 1, len(languages))]
    weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    moments = [(np.zeros(s, np.float32), np.zeros(s, np.float32)) for s in shapes]
    texts = np.stack([np.frombuffer(p[:WINDOW].ljust(WINDOW), np.uint8) for p in passages])
    truth = np.array([languages.index(l) for l in labels])
    by_language = [np.flatnonzero(truth == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        rows = np.array([rng.choice(by_language[k]) for k in rng.integers(len(languages), size=BATCH)])
        net, kept = Network(languages, *weights), ([], [])
        both = states_of(texts[rows].T, net, kept)
        error = probabilities(both, net.outputs)
        error[:, np.arange(BATCH), truth[rows]] -= 1
        error /= BATCH * WINDOW
        d_outputs = np.concatenate([np.einsum("tbu,tbl->ul", both, error), error.sum(axis=(0, 1))[None]])
        d_both = error @ net.outputs[:-1].T
        ahead = back_through_time(kept[0], d_both[:, :, :UNITS], net.states[0])
        back = back_through_time(kept[1], d_both[::-1, :, UNITS:], net.states[1])
        grads = [np.stack([ahead[0], back[0]]), np.stack([ahead[1], back[1]]), d_outputs]
        rate = 0.02 * (1 - 0.9 * step / steps)
        for w, g, (mean, square) in zip(weights, grads, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Network(languages, *weights)


def label(texts: list[bytes], net: Network, group: int = 2048) -> np.ndarray:
    """Mean probabilities of each text (none empty) over all its bytes."""
    sizes = np.array([len(t) for t in texts])
    counts = -(-sizes // WINDOW)
    padded = b"".join(t.ljust(n * WINDOW, b" ") for t, n in zip(texts, counts.tolist()))
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
    lengths = np.full(len(windows), WINDOW)
    lengths[np.cumsum(counts) - 1] = sizes - (counts - 1) * WINDOW
    sums = np.empty((len(windows), len(net.languages)), np.float32)
    for a in range(0, len(windows), group):
        found = probabilities(states_of(np.ascontiguousarray(windows[a : a + group].T), net), net.outputs)
        inside = np.arange(WINDOW)[:, None] < lengths[None, a : a + group]
        sums[a : a + group] = (found * inside[:, :, None]).sum(axis=0)
    return np.add.reduceat(sums.astype(np.float64), np.cumsum(counts) - counts) / sizes[:, None]


def labelling(net: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 200):
            texts = batch.column("text").to_pylist()
            known = [i for i, t in enumerate(texts) if net and t and LETTER.search(t)]
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                found = label([texts[i].encode().translate(LOWER) for i in known], net)
                for i, row in zip(known, found):
                    languages[i], scores[i] = net.languages[row.argmax()], min(1.0, float(row.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return run


def learn(labelled: DataFrame) -> Network | None:
    """Teach a network from ``doc_id, text, lang``; rows without a label or a letter are left out."""
    order = F.xxhash64(F.col("doc_id"), F.lit(1))
    begin = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(2)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    passages = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.substring(F.col("text"), begin, WINDOW).alias("passage"), order.alias("order")
    )
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "passage"))
    rows = passages.withColumn("n", first).where(F.col("n") <= PASSAGES).orderBy("lang", "n").collect()
    return train([r["passage"].encode().translate(LOWER) for r in rows], [r["lang"] for r in rows]) if rows else None


def identify(docs: DataFrame, net: Network | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document's whole text."""
    return only(docs, "doc_id", "text").mapInArrow(labelling(net), PREDICTED_SCHEMA)
