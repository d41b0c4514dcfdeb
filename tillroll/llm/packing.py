"""Packing tokenised documents into fixed windows with little padding.

Documents longer than the window are cut into full windows and a rest, so only
the histogram of piece lengths matters. Combinations of up to three lengths
that fill a window exactly are enumerated, non-negative least squares finds
how often to use each, the solution is rounded down, and the lengths that
remain are packed greedily, longest first. The plan speaks of the first,
second, ... piece of each length; every piece then finds its place from its
own number. Tokens never pass through the planning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.encoding import load_byte_bpe
from tillroll.llm.staging import join_stored
from tillroll.sources.staging import stored

WINDOW_TOKENS = 2048
END_ID = 1

# Of the most frequent lengths, so many start triples; pairs cover all lengths.
TRIPLE_STARTS = 48
SOLVER_STEPS = 200


def cut_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, add ``end_id``, and cut at multiples of the window.

    ``tokenizer`` is the path of a byte-level BPE file that every executor
    has. A null text is empty and yields the end id alone. Returns ``doc_id``,
    ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, and the piece's number among those of its length made by
    the same task (``task``, ``nth``). A repeated document yields its pieces
    again. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        import numpy as np
        import pandas as pd

        encode = load_byte_bpe(tokenizer)
        task, seen = TaskContext.get().partitionId(), Counter()
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "task", "nth"]
        for rows in batches:
            out, held = [], 0
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = np.append(encode(text), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    out.append((doc_id, start, len(piece), piece.tobytes(), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
                held += len(ids)
                if held > 4_000_000:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
            if out:
                yield pd.DataFrame(out, columns=columns)

    return texts.mapInPandas(
        cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, task int, nth long")


def _combinations(counts, window: int):
    """Rows of three lengths (0: none) that fill a window exactly."""
    import numpy as np

    present = np.flatnonzero(counts)
    present = present[(present > 0) & (present < window)]
    pairs = present[(2 * present <= window) & (counts[window - present] > 0)]
    rows = [np.stack([pairs, window - pairs, np.zeros_like(pairs)], axis=1)]
    for first in present[np.argsort(-counts[present], kind="stable")][:TRIPLE_STARTS]:
        rest = window - first
        second = present[2 * present <= rest]
        second = second[counts[rest - second] > 0]
        rows.append(np.stack([np.full_like(second, first), second, rest - second], axis=1))
    return np.unique(np.sort(np.concatenate(rows), axis=1), axis=0)


def _non_negative_least_squares(combos, counts):
    """Repeats x >= 0 that bring the lengths used near ``counts``, by multiplicative steps."""
    import numpy as np

    wanted = counts.astype(float)
    wanted[0] = 0
    used = lambda x: np.bincount(combos.ravel(), np.repeat(x, 3), len(counts)) * (np.arange(len(counts)) > 0)
    gain = wanted[combos].sum(axis=1)
    x = np.full(len(combos), wanted.sum() / max(1, 3 * len(combos)))
    for _ in range(SOLVER_STEPS):
        x *= gain / np.maximum(used(x)[combos].sum(axis=1), 1e-12)
    return x


def plan_windows(histogram: dict[int, int], window: int = WINDOW_TOKENS) -> Iterator[tuple[list[int], int]]:
    """Patterns (lengths in one window) and how many windows follow each.

    Uses every piece of the histogram exactly once.
    """
    import numpy as np

    left = np.zeros(window + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    if left[window]:
        yield [window], int(left[window])
        left[window] = 0
    combos = _combinations(left, window)
    if len(combos):
        repeats = np.floor(_non_negative_least_squares(combos, left) + 1e-9).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            pattern = Counter(int(n) for n in combos[i] if n)
            n = min(int(repeats[i]), *(int(left[k]) // m for k, m in pattern.items()))
            if n:
                for k, m in pattern.items():
                    left[k] -= n * m
                yield list(pattern.elements()), n
    while left.any():
        pattern, space = Counter(), window
        while True:
            fits = np.flatnonzero(left[:space + 1])
            fits = [k for k in fits[::-1] if left[k] > pattern[int(k)]][:1]
            if not fits:
                break
            pattern[int(fits[0])] += 1
            space -= int(fits[0])
        n = min(int(left[k]) // m for k, m in pattern.items())
        for k, m in pattern.items():
            left[k] -= n * m
        yield list(pattern.elements()), n


def _slots(histogram: dict[int, int], window: int):
    """For runs of pieces of one length, in order: their first key, window and offset."""
    import numpy as np

    taken, sequence, rows = Counter(), 0, []
    for pattern, n in plan_windows(histogram, window):
        offset = 0
        for length in pattern:
            rows.append(((length << 44) + taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, window: int = WINDOW_TOKENS) -> DataFrame:
    """Give every piece a window (``sequence_id``) and an ``offset`` there.

    ``pieces`` has ``length`` (1 to the window), and ``task`` and ``nth``,
    which together number the pieces of each length; its other columns are
    kept. Windows are numbered from 0 and their pieces leave no gaps.
    """
    pieces = stored(pieces, "pieces")
    counts = pieces.groupBy("task", "length").agg((F.max("nth") + 1).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.select("task", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                    "piece-counts")
    # One row for each length, so at most ``window`` rows.
    histogram = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(histogram, window)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, number):
        import numpy as np
        import pandas as pd

        key = (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64)
        run = slots[np.searchsorted(slots[:, 0], key, side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 1] + key - run[:, 0], "offset": run[:, 2]})

    placed = join_stored(pieces, before.drop("n"), ["task", "length"], "inner")
    keep = [c for c in pieces.columns if c not in ("task", "nth")]
    return (placed.withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select(*keep, "place.sequence_id", "place.offset"))
