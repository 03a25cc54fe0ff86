"""Byte-level BPE tokenizer files, applied to whole texts."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

# The split of text into pieces that byte-level BPE vocabularies are made for; merges never cross pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def bytes_by_sign() -> dict[str, int]:
    """The character that stands for each byte in such files: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class BytePairFile:
    """A ``tokenizers`` JSON file of a byte-level BPE; control strings in a text are ordinary text.

    The merges are applied in their order as ranks, which gives the file's own ids at a fraction of the time.  As
    training leaves them, all tokens of the vocabulary must be what the merges make of their bytes.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, byte = content["model"]["vocab"], bytes_by_sign()
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"]]
        tokens = list(dict.fromkeys([*byte, *merges]))
        highest = max([*vocabulary.values(), *(t["id"] for t in content.get("added_tokens", ()))])
        self.dtype = np.dtype("<u2" if highest < 2**16 else "<u4")
        self.ids = np.array([vocabulary[t] for t in tokens], self.dtype)
        ranks = {bytes([byte[sign] for sign in token]): rank for rank, token in enumerate(tokens)}
        self.merging = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, as consecutive little-endian integers of ``dtype``."""
        return self.ids[self.merging.encode_to_numpy(text, disallowed_special=())].tobytes()
