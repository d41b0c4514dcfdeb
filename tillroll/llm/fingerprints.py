"""Compact document fingerprints whose likeness estimates shared wording.

One-permutation MinHash: every run of five words is hashed once, the hash's top
bits choose one of 128 bins, and each bin keeps its smallest hash. An empty bin
takes the value of a filled one, chosen by a hash of both bin numbers, which two
texts choose alike as far as they fill the same bins. Of each bin the lowest four
bits are stored, as one hexadecimal digit. Likeness counts equal digits and
corrects for those that agree by chance. Everything runs on built-in column
functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
DIGIT_BITS = 4


# Where an empty bin looks for a value, in turn: one row of 128 bins for each try.
_TRIES = np.random.default_rng(8).integers(0, BINS, (12, BINS)).tolist()
_SPACE = " \t\n\x0b\x0c\r"


def _filled(bins: Column) -> Column:
    """Digits of all bins from an array of (bin, digit), in order of the bin."""
    numbers = F.sequence(F.lit(0), F.lit(BINS - 1))

    def fill(held, lookup):
        def digit(bin_number):
            tries = [F.get(held, F.get(F.lit(row), bin_number)) for row in _TRIES]
            # Few bins are filled if all tries fail; then the filled ones are put in an order of the bin's own.
            last = F.array_min(F.transform(F.map_keys(lookup), lambda d: F.struct(F.xxhash64(bin_number, d).alias("turn"), d.alias("bin"))))
            return F.coalesce(F.get(held, bin_number), *tries, F.element_at(lookup, last["bin"]))

        return F.array_join(F.transform(numbers, digit), "")

    # One-element arrays give the lookup and the array of digits names, so each is built once.
    built = F.transform(F.array(F.map_from_entries(bins)), lambda m: F.struct(
        m.alias("lookup"), F.transform(numbers, lambda b: F.element_at(m, b)).alias("held")))
    return F.element_at(F.transform(built, lambda x: fill(x["held"], x["lookup"])), 1)


def fingerprint(texts: DataFrame, keys: list[str], text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``keys`` and the ``fingerprint`` of each text: 128 hexadecimal digits, or
    an empty string for a null text or one without words.

    A text of fewer than ``words`` words counts as one run. ``keys`` must tell
    the rows apart. If the input is already partitioned by some of them, no
    shuffle is needed.
    """
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_SPACE))
    split = texts.select(*keys, F.split(trimmed, r"[\x20\x09-\x0D]+").alias("_words"))
    starts = split.select(*keys, "_words", F.posexplode_outer("_words").alias("_start", "_word")).filter(
        (F.col("_start") == 0) | (F.col("_start") <= F.size("_words") - words))
    # Places past the last word are null and leave the hash as it is.
    run = F.xxhash64("_word", *[F.get("_words", F.col("_start") + k) for k in range(1, words)])
    hashes = starts.select(*keys, F.when(F.get("_words", F.lit(0)) != "", run).alias("hash"))
    least = hashes.groupBy(*keys, F.shiftrightunsigned("hash", 64 - BINS.bit_length() + 1).cast("int").alias("bin")).agg(
        F.min(F.col("hash")).alias("least"))
    digit = F.lower(F.hex(F.col("least").bitwiseAND((1 << DIGIT_BITS) - 1)))
    bins = F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", digit.alias("digit"))))
    return least.groupBy(*keys).agg(bins.alias("bins")).select(
        *keys, F.when(F.size("bins") > 0, _filled(F.col("bins"))).otherwise("").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common runs of words, 0 to 1, from two fingerprints.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    chance = 1.0 / (1 << DIGIT_BITS)
    equal = F.aggregate(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int")),
                        F.lit(0), lambda total, x: total + x) / F.lit(float(BINS))
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))))
