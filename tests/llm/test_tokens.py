"""The tokenizer file's ids against the ``tokenizers`` library, on its own tokens and on made-up words."""

import os
import random
import time

import numpy as np
from tokenizers import Tokenizer

from sectorscope.llm.tokens import BytePairFile

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def both():
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    return BytePairFile(PATH), library


def test_ids_equal_the_library():
    ours, library = both()
    tokens = [library.decode([i]) for i in range(50_256)]
    texts = [*tokens, "", "<|endoftext|> it's\n\n  3½ x 　y 東京 👍🏽", " " * 3000 + "a" * 3000, "".join(tokens)]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ours.encode(text), ours.dtype).tolist() == found.ids


def test_new_words_are_cheap():
    ours, library = both()
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("aeioubcdnrst", k=10)) for _ in range(100_000))
    start = time.process_time()
    ids = ours.encode(text)
    between = time.process_time()
    assert np.frombuffer(ids, ours.dtype).tolist() == library.encode(text, add_special_tokens=False).ids
    assert between - start < time.process_time() - between
