"""Token counts of whole texts, however long, by a public tokenizer.

A text of ordinary length is the sum of its words, each distinct word encoded
once. A huge text is encoded in overlapping chunks with character offsets. The
next chunk starts where a token of the last one does, and the two are joined at
a boundary after which both have the same tokens. Byte-pair encoding makes that
safe within a word too: a row of tokens is the encoding of its text if each pair
of neighbours is, and every pair lies in one of the chunks. So texts without
spaces are cut like any other. Where the chunks don't agree, the overlap is
widened and then the chunk, up to the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.encoding import load_tokenizer

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 512

_UNIT = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# So many tokens must agree after the boundary.
AGREEING = 8
# Longer runs without a space are encoded anew each time.
WORD_CHARS = 500
_LONG_WORD = re.compile(rf"\S{{{WORD_CHARS}}}")
# White space to Python's patterns but not to the tokenizers'.
_ODD_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


def _tokens(tokenizer, text: str, start: int, stop: int) -> np.ndarray:
    """First character, one past the last, and id of each token of a part of the text."""
    e = tokenizer.encode(text[start:stop], add_special_tokens=False)
    spans = np.array(e.offsets, dtype=np.int64).reshape(-1, 2) + start
    return np.column_stack([spans, np.array(e.ids, dtype=np.int64)])


def _agreement(left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
    """Places in both from which on the next tokens are the same."""
    places = {tuple(t): k for k, t in reversed([*enumerate(right[right[:, 0] < left[-1, 1]].tolist())])} if len(left) else {}
    for i, token in enumerate(left[:len(left) - AGREEING].tolist()):
        k = places.get(tuple(token))
        if k is not None and np.array_equal(left[i:i + AGREEING], right[k:k + AGREEING]):
            return i, k
    return None


def count_long_text(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text encoded in overlapping chunks; equal to encoding it whole."""
    total, start, size = 0, 0, chunk
    left = _tokens(tokenizer, text, 0, size)
    while start + size < len(text):
        stop, width, found = start + size, overlap, None
        while found is None and width <= size // 2:
            first = int(np.searchsorted(left[:, 0], stop - width))
            if first == len(left) and text[stop - width:stop].isspace():
                # White space without tokens, which no token can cross.
                begin, found = stop - 1, (0, 0)
                right = _tokens(tokenizer, text, begin, begin + chunk)
            elif first < len(left):
                begin = int(left[first, 0])
                right = _tokens(tokenizer, text, begin, begin + chunk)
                found = _agreement(left[first:], right)
            width *= 2
        if found is None:
            size *= 2
            left = _tokens(tokenizer, text, start, start + size)
            continue
        total += first + found[0]
        start, size, left = begin, chunk, right[found[1]:]
    return total + len(left)


class TokenCounter:
    """Counts tokens, encoding each distinct word once.

    For tokenizers that never join a word to what follows the next white
    space. Special tokens change how white space before them is cut, so texts
    that contain one are encoded whole.
    """

    def __init__(self, path: str, keep: int = 500_000):
        self.tokenizer = load_tokenizer(path)
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + [*_ODD_SPACE]
        self.known: dict[str, int] = {}
        self.keep = keep

    def _encode(self, texts: list[str]) -> Iterator[int]:
        for i in range(0, len(texts), 4096):
            yield from map(len, self.tokenizer.encode_batch_fast(texts[i:i + 4096], add_special_tokens=False))

    def count(self, texts: list[str], group_chars: int = 1 << 20) -> list[int]:
        """Tokens of each text."""
        counts: list[int] = []
        group: list[str] = []
        size = 0
        for text in [*texts, None]:
            if text is None or size + len(text) > group_chars:
                counts += self._count_group(group)
                group, size = [], 0
            if text is not None:
                group.append(text)
                size += len(text)
        return counts

    def _count_group(self, texts: list[str]) -> list[int]:
        direct = [len(t) > CHUNK_CHARS or any(s in t for s in self.whole) or _LONG_WORD.search(t) is not None for t in texts]
        words = [[] if d else _UNIT.findall(t) for t, d in zip(texts, direct)]
        distinct = set().union(*words)
        if len(self.known) + len(distinct) > self.keep:
            self.known = {}
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, self._encode(new)))
        return [count_long_text(self.tokenizer, t) if d else sum(map(self.known.__getitem__, w))
                for t, w, d in zip(texts, words, direct)]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document's whole text.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor
    has. No begin, end or other special tokens are added. A null text counts
    as empty; repeated documents are counted each. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def count(batches):
        import pandas as pd

        counter = TokenCounter(tokenizer)
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": [len(t.encode()) for t in rows["text"]],
                                "n_tokens": counter.count(rows["text"].tolist())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long")
