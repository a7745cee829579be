"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

# Where the vocabulary's tokenizer cuts a text before merging bytes, written without backtracking.
CUTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class ByteBpe:
    """Encoder for a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, special = content["model"]["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]}
        # The file writes visible Latin-1 bytes as themselves and the rest as characters from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=CUTS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers.

        With ``special``, strings that spell a special token become that token, as in ``tokenizers``;
        else they are text like any other, so that a separator only stands where one was put.
        """
        return self._bpe.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder for this file, shared by the tasks that one Python process runs after another."""
    return ByteBpe(path)
