"""How the wording of each source differs from the other sources of its language.

Every document becomes counts of its words: one table lowers letters and blanks
separators in a single pass over the bytes, the rest is cut at the blanks, and a
counter gives each distinct word's frequency. Only words that occur travel on;
Spark sums them by source, keeps a vocabulary for each language, and compares
shares of it. Words that a source lacks enter through their common share, so no
table of all words by all sources is made.

Shares are whole numbers, in billionths, so results don't depend on the order of
sums.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import join_stored
from tillroll.sources.staging import stored

LEAST_DOCUMENTS = 30
# Added to every count, so that a word that a source lacks still has a share.
PRIOR = 5
TOP_TERMS = 50

# Words are runs of ASCII letters and of all characters beyond ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Distinct words of documents held at a time.
HELD_WORDS = 1_000_000
COUNTS = "lang string, source string, term string, n long, documents long"


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each ``term`` in each ``lang`` and ``source``, and the ``documents`` that have it.

    All rows of a language's term are in one task.
    """
    def count(batches):
        import pyarrow as pa

        def summed():
            owners = pa.array([g for g, n in zip(groups, sizes) for _ in range(n)], pa.int64())
            found = pa.table({"group": owners, "term": pa.array(terms, pa.binary()), "n": pa.array(counts, pa.int64())})
            found = found.group_by(["group", "term"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
            named = lambda i: pa.array([name[i] for name in numbers], pa.string()).take(found["group"].combine_chunks())
            yield from pa.table({"lang": named(0), "source": named(1), "term": found["term"].cast(pa.string()),
                                 "n": found["n_sum"], "documents": found["n_count"]}).to_batches(100_000)

        numbers: dict[tuple[str, str], int] = {}
        groups, sizes, terms, counts = [], [], [], []
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source")), part.column("text").cast(pa.binary()).to_pylist()):
                    words = Counter(text.translate(WORD_BYTES).split())
                    groups.append(numbers.setdefault((lang, source), len(numbers)))
                    sizes.append(len(words))
                    terms.extend(words)
                    counts.extend(words.values())
                    if len(terms) > HELD_WORDS:
                        yield from summed()
                        groups, sizes, terms, counts = [], [], [], []
        if terms:
            yield from summed()

    # Dealt by term, not by source too, so that the terms of all sources can be gathered without another shuffle.
    return (_filled(docs, "lang", "source", "text").mapInArrow(count, COUNTS).repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _filled(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])


def _share(n, size, vocabulary, prior: int, div):
    """1 + floor(10**9 * (n + prior) / (size + prior * vocabulary)), exactly, of columns or arrays.

    Divides three digits at a time, so that whole numbers of 64 bits suffice for sizes up to 9 * 10**15.
    """
    total, left = size + prior * vocabulary, n + prior
    share = div(left, total)
    for _ in range(3):
        left = left % total * 1000
        share = share * 1000 + div(left, total)
    return share + 1


def _pair_sums(terms: DataFrame, prior: int) -> DataFrame:
    """For each language and source number ``at``: summed differences to all its sources, for parts of the terms."""
    def compare(batches):
        import numpy as np
        import pandas as pd

        for rows in batches:
            for lang, own in rows.groupby("lang"):
                sizes, vocabulary = np.asarray(own["sizes"].iloc[0]), int(own["vocabulary"].iloc[0])
                zero = _share(0, sizes, vocabulary, prior, np.floor_divide)
                step = max(1, 1_000_000 // len(zero))
                total = np.zeros((len(zero), len(zero)), dtype=np.int64)
                for i in range(0, len(own), step):
                    part = own.iloc[i:i + step]
                    shares = np.tile(zero, (len(part), 1))
                    row, at = np.repeat(np.arange(len(part)), part["ats"].map(len)), np.concatenate(part["ats"].to_list())
                    shares[row, at] = _share(np.concatenate(part["counts"].to_list()), sizes[at], vocabulary, prior, np.floor_divide)
                    for k in range(len(zero)):
                        total[k] += np.abs(shares - shares[:, k:k + 1]).sum(axis=0)
                yield pd.DataFrame({"lang": lang, "at": np.arange(len(zero)), "sums": list(total)})

    return terms.mapInPandas(compare, "lang string, at int, sums array<long>")


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, prior: int = PRIOR, top: int = TOP_TERMS) -> DataFrame:
    """Differences between sources of a language: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    The vocabulary of a language holds the words in at least ``least_documents``
    of its documents. Part ``pair`` ranks the other sources by the summed
    difference of all shares, part ``term`` the ``top`` words that a source has
    more often than its language. Null texts, languages and sources are empty.
    Sources without words, and languages without a vocabulary, keep their pairs;
    repeated rows count each; other columns are ignored.
    """
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(_filled(docs, "lang", "source").distinct().select("lang", "source", number.alias("at")), "sources")
    numbered = join_stored(count_terms(docs), groups, ["lang", "source"], "inner", F.octet_length("source"))
    terms = stored(numbered.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"),
                                                        F.collect_list(F.struct("at", "n")).alias("found"))
                   .filter(F.col("documents") >= least_documents), "vocabulary")

    sizes = terms.select("lang", F.explode("found").alias("f")).groupBy("lang", "f.at").agg(F.sum("f.n").alias("size"))
    by_lang = (groups.join(sizes, ["lang", "at"], "left").groupBy("lang")
               .agg(F.sort_array(F.collect_list(F.struct("at", "source", F.coalesce("size", F.lit(0)).alias("size")))).alias("sources")))
    totals = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("n").alias("lang_size"))
    langs = stored(by_lang.join(totals, "lang", "left").fillna(0), "languages")

    div = lambda a, b: F.call_function("div", a, b)
    share = lambda n, size: _share(F.col(n), F.col(size), F.col("vocabulary"), prior, div)
    sources = langs.select("lang", "vocabulary", "lang_size", F.posexplode("sources").alias("at", "s")).select("*", "s.source", "s.size").drop("s")
    found = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("found").alias("f")).select("lang", "term", "lang_n", "f.at", "f.n")
    above = (join_stored(found, sources, ["lang", "at"], "inner", F.octet_length("source"))
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (share("n", "size") - share("lang_n", "lang_size")).alias("value")).filter("value > 0"))
    known = join_stored(terms, langs, "lang", "inner", 40 * F.size("sources"))
    counted = known.select("lang", "vocabulary", F.col("sources.size").alias("sizes"), F.col("found.at").alias("ats"), F.col("found.n").alias("counts"))

    # Languages without a vocabulary have differences of 0.
    none = langs.select("lang", F.posexplode("sources").alias("at", "s"), F.transform("sources", lambda s: F.lit(0).cast("long")).alias("sums"))
    sums = _pair_sums(counted, prior).unionByName(none.drop("s"))
    pairs = sums.select("lang", "at", F.posexplode("sums").alias("other", "value")).groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    name = lambda at: F.get("sources", F.col(at))["source"]
    pairs = (join_stored(pairs.filter("at != other"), langs, "lang", "inner", 40 * F.size("sources"))
             .select("lang", name("at").alias("source"), F.lit("pair").alias("part"), name("other").alias("item"), "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(above).filter(F.col("rank") <= top))
