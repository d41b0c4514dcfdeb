"""SimHash near-duplicates.

A document's 64-bit fingerprint has each bit set that over half its shingles'
hashes have set. Fingerprints are cut into more blocks than bits may differ, so
two near ones agree on all but ``distance`` blocks at least; documents meet on
each such choice of blocks, and the Hamming distance decides. Only distinct
fingerprints are compared. Inside a meeting place the links found are reduced to
those that connect its groups, so a large group of copies does not yield all
its pairs; crowded places are split into parts that meet two by two.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import join_stored
from tillroll.operators.components import connected_components
from tillroll.sources.staging import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Fingerprints compared at once in one meeting place.
PART = 1024


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text as a signed 64-bit number; 0 without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = (np.append(0, ends[:-1]))[:max(1, len(tokens) - words + 1)].tolist()
    stops = (ends[min(words, len(tokens)) - 1:] - 1).tolist()
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), 1 << 15):
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[i:i + (1 << 15)], stops[i:i + (1 << 15)])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; a null text has no words."""
    def compute(batches):
        for rows in batches:
            yield rows[["doc_id"]].assign(fingerprint=[fingerprint(t, words) for t in rows["text"]])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(compute, f"doc_id {kind}, fingerprint long")


def _masks(count: int, distance: int) -> list[int]:
    """Signed masks of every choice of blocks on which two near fingerprints may agree,
    with enough blocks that ``count`` fingerprints seldom meet by chance."""
    blocks = distance + 1
    while blocks < 2 * distance and count >> (64 * (blocks - distance) // blocks - 2):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(values, distance: int):
    """Links that connect near fingerprints as all their links would."""
    import numpy as np

    values = np.unique(np.asarray(values, dtype=np.int64))
    bits = values.view(np.uint64)
    root = np.arange(len(values))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance
    for i in range(len(values)):
        others = np.flatnonzero(near[i, i + 1:]) + i + 1
        for j in others[root[others] != root[i]]:
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((values[i], values[j]))
    return links


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints as all links of
    ``distance`` bits or fewer would. ``prints`` holds distinct ``fingerprint`` values."""
    masks = _masks(prints.count(), distance)
    value = F.col("fingerprint")
    met = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m)).alias("agreed")) for i, m in enumerate(masks)]))
        .alias("place"))
    crowd = met.groupBy("place").count().filter("count > 1").withColumn("parts", F.ceil(F.col("count") / PART).cast("int"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    shared = met.join(crowd, "place").select("place", "fingerprint", "parts", part.alias("part"))
    pairs = (shared.select("place", "fingerprint", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .groupBy("place", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def link(batches):
        import pandas as pd

        for rows in batches:
            found = [pair for m in rows["members"] for pair in _forest(m, distance)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return pairs.mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Equal texts, and all texts without words, share a fingerprint. Repeated
    rows each keep their row; other columns are ignored.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = stored(rooted.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return join_stored(prints, members, ["fingerprint"], "inner").select("doc_id", "fingerprint", "component_id")


def fingerprint_text(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near-duplicates."""
    extra = stored(near_duplicates(docs, words, distance).filter("doc_id != component_id")
                   .select(F.col("doc_id").alias("dropped_id")).distinct(), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"))
    return join_stored(rows, extra, F.col("row.doc_id") == F.col("dropped_id"), "left_anti").select("row.*")
