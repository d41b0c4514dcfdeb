"""Opening public tokenizer files inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np

# Split pattern of the byte-level BPE vocabularies.
BYTE_BPE_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_LONG_SPACE = re.compile(r"\s{100000}")


def load_tokenizer(path: str):
    """The tokenizer in a ``.json`` file, on one thread: Spark runs a task a core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself
    if printable, otherwise the next free one from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_byte_bpe(path: str) -> Callable[[str], np.ndarray]:
    """Encodes a text by the byte-level BPE of a ``.json`` file whose ids follow the merge order.

    Gives the ids of the file's own library, without added special tokens,
    several times faster. Only texts with very long runs of white space, which
    the fast encoder refuses, go through that library.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if _LONG_SPACE.search(text):
            return np.array(load_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode
