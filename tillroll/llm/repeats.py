"""Removing passages that repeat across documents, by sorting suffixes.

A byte goes if it lies in a run of 50 bytes that also starts in a document with a
smaller id. Every 50-byte run has an anchor, the smallest hash among its 24-byte
parts, so equal runs have equal anchors wherever they lie. Three passes follow:

1. Anchors are gathered to find those that several documents have. All other
   runs are unique and need no sorting.
2. Stretches of text whose runs share such an anchor are gathered by anchor.
   Each gathering sorts the suffixes of its distinct stretches with the
   difference-cover method, compares neighbours, and learns the smallest
   document of every run.
3. The runs found are cut out of the documents.

Within a few megabytes of documents, only the first document with an anchor or stretch
is sent on for the others, so a passage that very many documents share
reaches one task once for each such part. A common line with other text around it in
each document gives its anchor many different stretches; beyond a limit, these
are cut into single runs and gathered by a hash of the run instead.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import join_stored
from tillroll.llm.suffixes import equal_prefixes
from tillroll.llm.words import powers, text_batches
from tillroll.sources.staging import stored

LENGTH = 50
ANCHOR = 24
STRETCH = 1 << 17
GATHERED_BYTES = 2 << 20
ANCHOR_BYTES = 1 << 20
# Text that a task works on at a time.
PART_BYTES = 4 << 20

_BYTE = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of run starts with one anchor: their first, one past the last, anchor, text and a hash of their bytes."""
    first, last, anchors, hashes = [], [], [], []
    up, down = powers(2 * STRETCH)
    for start in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[start:start + STRETCH + LENGTH - 1]
        n = len(part) - LENGTH + 1
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[part] * up[:len(part)], out=total[1:])
        least = _mixed((total[ANCHOR:] - total[:-ANCHOR]) * down[:len(part) - ANCHOR + 1])
        span, width = LENGTH - ANCHOR + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[span - width:span - width + n])
        # Runs that would cross the end of a text don't exist.
        ends = offsets[np.searchsorted(offsets, start, "right"):np.searchsorted(offsets, start + len(part), "left")] - start
        crossing = np.zeros(n + 1, dtype=np.int64)
        np.add.at(crossing, np.clip(ends - LENGTH + 1, 0, n), 1)
        np.add.at(crossing, np.clip(ends, 0, n), -1)
        real = np.cumsum(crossing[:n]) == 0
        changes = np.append(True, (least[1:] != least[:-1]) | (real[1:] != real[:-1]))
        begins = np.flatnonzero(changes)
        stops = np.append(begins[1:], n)
        begins, stops = begins[real[begins]], stops[real[begins]]
        first.append(begins + start)
        last.append(stops + start)
        anchors.append(_mixed(least[begins]))
        hashes.append((total[stops + LENGTH - 1] - total[begins]) * down[begins])
    if not first:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    first = np.concatenate(first)
    texts = np.searchsorted(offsets, first, "right") - 1
    return first, np.concatenate(last), np.concatenate(anchors), texts, np.concatenate(hashes)


def single_runs(data: np.ndarray, first: np.ndarray, last: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches cut into runs: their first, one past the last, hash and text.

    Neighbours are equal only where one byte is repeated. They stay together in
    powers of two, so that few different stretches have the same hash.
    """
    sizes = last - first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = np.zeros(len(at), dtype=np.uint64)
    for i in range(LENGTH):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + _BYTE[data[at + i]]
    begins = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(at)])
    left = np.diff(np.append(begins, len(at)))
    first, hashes, texts = at[begins], _mixed(hashes[begins]), texts[owner[begins]]
    out = []
    while len(left):
        size = 1 << np.log2(left).astype(np.int64)
        out.append((first, first + size, hashes, texts))
        more = left > size
        first, left, hashes, texts = (first + size)[more], (left - size)[more], hashes[more], texts[more]
    return tuple(np.concatenate(x) for x in zip(*out))


def _different_bytes(anchors: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The size of each stretch, or 0 if another with its anchor is equal; anchors are in order."""
    same = anchors[1:] == anchors[:-1]
    several = np.flatnonzero((np.append(same, False) | np.append(False, same))[:len(anchors)])
    several = several[np.lexsort((hashes[several], anchors[several]))]
    equal = (anchors[several[1:]] == anchors[several[:-1]]) & (hashes[several[1:]] == hashes[several[:-1]])
    sizes = sizes.copy()
    sizes[several[1:][equal]] = 0
    return sizes


def _gathering(anchors: np.ndarray, gatherings: int) -> np.ndarray:
    return ((anchors & np.uint64(0xFFFFFFFF)) % np.uint64(gatherings)).astype(np.int64)


def _code(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(32)).astype(np.uint32)


def _groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with the places that hold it."""
    order = np.argsort(keys, kind="stable")
    values, first = np.unique(keys[order], return_index=True)
    for value, places in zip(values.tolist(), np.split(order, first[1:])):
        yield value, places


def _parts(batches) -> Iterator[tuple]:
    """Documents with about ``PART_BYTES`` of text: their rows, bytes, and where each text starts."""
    for batch in batches:
        for start, stop, data, offsets in text_batches(batch.column("text"), PART_BYTES):
            yield batch.slice(start, stop - start), data, offsets


def _shared_anchors(texts: DataFrame, gatherings: int) -> DataFrame:
    """``doc_id`` and ``code`` of each of its anchors that other documents have too.

    A null ``doc_id`` has the anchors with more than ``ANCHOR_BYTES`` of different stretches.
    """
    def ask(batches):
        import pyarrow as pa

        for number, (part, data, offsets) in enumerate(_parts(batches)):
            ids = part.column("doc_id").to_numpy()
            begin, end, anchors, texts, hashes = anchored_runs(data, offsets)
            order = np.lexsort((texts, anchors))
            anchors, texts = anchors[order], texts[order]
            sizes = np.append(0, np.cumsum(_different_bytes(anchors, hashes[order], (end - begin)[order] + LENGTH - 1)))
            sizes = np.diff(sizes[np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)]), len(anchors))])
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1]))[:len(anchors)]
            anchors, docs = anchors[new], ids[texts[new]]
            first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)])
            times = np.diff(np.append(first, len(anchors)))
            several = np.repeat(times > 1, times)
            rows = [(g, _code(anchors[first[p]]).tobytes(), docs[first[p]].tobytes(), (times[p] > 1).tobytes(),
                     sizes[p].astype(np.uint32).tobytes())
                    for g, p in _groups(_gathering(anchors[first], gatherings))]
            rows += [((number + d) % gatherings, _code(anchors[several][p]).tobytes(), docs[several][p].tobytes(), None, None)
                     for d, p in _groups(docs[several] % 16)]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, (
                pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()))], ["gathering", "codes", "docs", "known", "sizes"])

    def answer(rows):
        import pandas as pd

        asked = rows[rows["known"].notna()]
        told = rows[rows["known"].isna()]
        join = lambda column, kind: np.frombuffer(b"".join(column), dtype=kind)
        codes, docs, known = join(asked["codes"], np.uint32), join(asked["docs"], np.int64), join(asked["known"], bool)
        order = np.argsort(codes, kind="stable")
        codes, docs, known = codes[order], docs[order], known[order]
        sizes = np.append(0, np.cumsum(join(asked["sizes"], np.uint32)[order], dtype=np.int64))
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
        large = codes[first[np.diff(sizes[np.append(first, len(codes))]) > ANCHOR_BYTES]]
        same = codes[1:] == codes[:-1]
        found = (np.append(same, False) | np.append(False, same))[:len(codes)] & ~known
        codes = np.concatenate([codes[found], join(told["codes"], np.uint32), large])
        docs = np.concatenate([docs[found], join(told["docs"], np.int64), np.zeros(len(large), np.int64)])
        missing = np.arange(len(docs)) >= len(docs) - len(large)
        return pd.DataFrame({"doc_id": pd.arrays.IntegerArray(docs, missing), "code": codes.view(np.int32)})

    asked = texts.mapInArrow(ask, "gathering long, codes binary, docs binary, known binary, sizes binary")
    return asked.groupBy("gathering").applyInPandas(answer, "doc_id long, code int")


def _gathered_stretches(texts: DataFrame, gatherings: int, large: np.ndarray) -> DataFrame:
    """Stretches with shared anchors, and spans already known to go, by ``gathering``.

    ``texts`` has ``doc_id``, ``text`` and ``codes``, the anchors it shares;
    stretches with an anchor in ``large`` are cut into runs.
    """
    def ask(batches):
        import pyarrow as pa

        for number, (part, data, offsets) in enumerate(_parts(batches)):
            ids = part.column("doc_id").to_numpy()
            first, last, anchors, texts, _ = anchored_runs(data, offsets)
            codes = part.column("codes")
            shared = codes.flatten().to_numpy().view(np.uint32).astype(np.uint64)
            marks = shared | np.repeat(np.arange(len(codes), dtype=np.uint64), codes.value_lengths()) << np.uint64(32)
            kept = np.isin(_code(anchors).astype(np.uint64) | texts.astype(np.uint64) << np.uint64(32), marks)
            first, last, anchors, texts = first[kept], last[kept], anchors[kept], texts[kept]
            cut = np.isin(_code(anchors), large)
            if cut.any():
                runs = single_runs(data, first[cut], last[cut], texts[cut])
                first, last, anchors, texts = (np.concatenate([x[~cut], y]) for x, y in zip((first, last, anchors, texts), runs))
            docs, begin = ids[texts], first - offsets[texts]
            whole = data.tobytes()
            owner: dict[bytes, int] = {}
            parts = [whole[a:b] for a, b in zip(first.tolist(), (last + LENGTH - 1).tolist())]
            # The smallest document with a stretch asks for all; the others lose theirs.
            asks = np.zeros(len(parts), dtype=bool)
            order = np.lexsort((begin, docs)).tolist()
            doc_list = docs.tolist()
            for i in order:
                asks[i] = owner.setdefault(parts[i], doc_list[i]) == doc_list[i]
            rows = []
            places = np.flatnonzero(asks)
            for g, p in _groups(_gathering(anchors[places], gatherings)):
                p = places[p]
                rows.append((g, [parts[i] for i in p], docs[p].tobytes(), begin[p].tobytes(), None))
            stop = begin + last - first + LENGTH - 1
            # Neighbouring stretches overlap: a passage that a document loses is one span here.
            told = merged_by_document(docs[~asks], begin[~asks], stop[~asks])
            for d, p in _groups(told[0] % 16):
                rows.append(((number + d) % gatherings, [], *(x[p].tobytes() for x in told)))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, (
                pa.int64(), pa.list_(pa.binary()), pa.binary(), pa.binary(), pa.binary()))],
                ["gathering", "parts", "docs", "starts", "stops"])

    return texts.mapInArrow(ask, "gathering long, parts array<binary>, docs binary, starts binary, stops binary")


def _repeated_spans(stretches: DataFrame) -> DataFrame:
    """``doc_id`` and packed ``spans`` to remove, in one row for each document of a gathering.

    Spans of different gatherings may overlap.
    """
    def answer(rows):
        import pandas as pd

        join = lambda column: np.frombuffer(b"".join(column), dtype=np.int64)
        told = rows[rows["stops"].notna()]
        asked = rows[rows["stops"].isna()]
        found = [(join(told["docs"]), join(told["starts"]), join(told["stops"]))]
        parts = [p for part in asked["parts"] for p in part]
        if parts:
            found.append(_removed(parts, join(asked["docs"]), join(asked["starts"])))
        docs, *spans = merged_by_document(*(np.concatenate(x) for x in zip(*found)))
        spans = np.stack(spans, axis=1)
        return pd.DataFrame([(d, spans[p].tobytes()) for d, p in _groups(docs)], columns=["doc_id", "spans"])

    return stretches.groupBy("gathering").applyInPandas(answer, "doc_id long, spans binary")


def _removed(parts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Documents, starts and stops of the bytes of ``parts`` that a smaller document has too."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    part = np.array([numbers[p] for p in parts])
    smallest = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(smallest, part, docs)
    text = np.frombuffer(b"".join(numbers), dtype=np.uint8)
    sizes = np.array([len(p) for p in numbers])
    begins = np.cumsum(sizes) - sizes
    runs = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(sizes)), runs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    group = equal_prefixes(text, begins[owner] + at, LENGTH)
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, smallest[owner])
    earlier = least[group] < smallest[owner]
    # Later documents with the same stretch lose all of it, the first one what others had before.
    whole = docs > smallest[part]
    out = [(docs[whole], starts[whole], starts[whole] + sizes[part[whole]])]
    lost = np.flatnonzero(earlier)
    if len(lost):
        gaps = np.append(True, (np.diff(lost) > 1) | (np.diff(owner[lost]) > 0))
        head, tail = lost[gaps], lost[np.append(gaps[1:], True)]
        holders = np.flatnonzero(~whole)
        by_part = holders[np.argsort(part[holders], kind="stable")]
        low, high = (np.searchsorted(part[by_part], owner[head], side) for side in ("left", "right"))
        times = high - low
        run = np.repeat(np.arange(len(head)), times)
        holder = by_part[np.repeat(low, times) + np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)]
        out.append((docs[holder], starts[holder] + at[head[run]], starts[holder] + at[tail[run]] + LENGTH))
    return tuple(np.concatenate(x) for x in zip(*out))


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Spans (start, stop) in order, with those that touch or overlap made one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    if not len(spans):
        return spans
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[new, 0], reach[np.append(new[1:], True)]], axis=1)


def merged_by_document(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Documents, starts and stops of spans, in order, with those that touch or overlap in a document made one."""
    ids, rank = np.unique(docs, return_inverse=True)
    # Laid end to end with a gap between documents, so that spans of different ones never touch.
    width = stops.max(initial=0) + 1
    spans = merged_spans(np.stack([starts, stops], axis=1) + (rank * width)[:, None])
    return ids[spans[:, 0] // width], spans[:, 0] % width, spans[:, 1] % width


def shared_stretches(docs: DataFrame) -> DataFrame:
    """The stretches to compare, gathered so that equal runs meet and no gathering is large."""
    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    gatherings = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GATHERED_BYTES + 1
    shared = stored(_shared_anchors(texts, gatherings).groupBy(F.col("doc_id").alias("shared_id"))
                    .agg(F.collect_list("code").alias("codes")), "shared-anchors")
    some = texts.join(shared, F.col("doc_id") == F.col("shared_id")).select("doc_id", "text", "codes")
    large = shared.filter("shared_id is null").select("codes").first()
    return _gathered_stretches(some, gatherings, np.array(large[0] if large else [], dtype=np.int32).view(np.uint32))


def find_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document that loses bytes, as a stored table.

    ``spans`` packs 64-bit starts and stops of the maximal runs to remove from
    the text's UTF-8 bytes, in order. ``doc_id`` is a long; rows that repeat
    one count as one document.
    """
    @F.pandas_udf("binary")
    def merge(spans):
        import pandas as pd

        return pd.Series([merged_spans(np.frombuffer(b"".join(s), dtype=np.int64).reshape(-1, 2)).tobytes() for s in spans])

    spans = _repeated_spans(shared_stretches(docs)).groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
    return stored(spans.select("doc_id", merge("spans").alias("spans")), "repeated-spans")


def kept_bytes(text: str, spans: bytes | None) -> tuple[bytes, int, int]:
    """The text's bytes outside the spans, how many were removed, and in how many runs."""
    data = text.encode()
    if not spans:
        return data, 0, 0
    cuts = np.frombuffer(spans, dtype=np.int64).reshape(-1, 2).tolist()
    edges = [0, *(x for cut in cuts for x in cut), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, len(data) - len(kept), len(cuts)


def _with_spans(docs: DataFrame) -> DataFrame:
    spans = find_repeats(docs).withColumnRenamed("doc_id", "spanned_id")
    rows = docs.select(F.struct("*").alias("row"))
    return join_stored(rows, spans, F.col("row.doc_id") == F.col("spanned_id"), "left", F.octet_length("spans"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """For each document: ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept_sha256`` of what stays.

    A null text is empty. Other columns are ignored.
    """
    def report(batches):
        for rows in batches:
            kept = [kept_bytes(t, s) for t, s in zip(rows["text"], rows["spans"])]
            yield rows[["doc_id"]].assign(
                n_bytes=[len(k) + n for k, n, _ in kept], n_removed=[n for _, n, _ in kept], n_spans=[c for *_, c in kept],
                kept_sha256=[hashlib.sha256(k).hexdigest() for k, *_ in kept])

    found = _with_spans(docs.select("doc_id", "text")).select("row.doc_id", F.coalesce("row.text", F.lit("")).alias("text"), "spans")
    return found.mapInPandas(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; ``n_chars``, if there, is counted anew.

    Where a cut splits a character, the rest of it goes too. A document keeps
    its row even if nothing of its text is left.
    """
    @F.pandas_udf("string")
    def kept(text, spans):
        import pandas as pd

        return pd.Series([t if t is None or not s else kept_bytes(t, s)[0].decode("utf-8", "ignore") for t, s in zip(text, spans)])

    cut = _with_spans(docs).withColumn("kept", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(kept("row.text", "spans")))
    columns = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return cut.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
