"""Token ids of the packer against the vocabulary's own library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tsscope.llm.packing import WordEncoder

PARTS = ["a", "the", "'s", "\u00e9", "\u65e5", "1", "\u00b2", "!", "...", " ", " ", " ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\x85", "<|endoftext|>", "<|end"]


def test_ids_equal_the_library(spark):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encoder = WordEncoder(f"{folder}/byte_bpe_50k.tiktoken")
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)
