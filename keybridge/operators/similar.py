"""Pairs of texts that share most of their words, without comparing all pairs.

The sizes of two word sets say how many words they must share to be similar. Sets are looked up by groups of so
many words, or by smaller groups where those would be too many; as words are put in order from rare to common,
groups of the first, rarest words are enough. So nearly all pairs that are compared are similar, also where many
texts use the same few words.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import groupby
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keybridge.functions import exact_mean


def words(text: Column | str) -> Column:
    """The different words of a text: runs of letters, marks and numbers in any script, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))


def _word_sets(texts: DataFrame) -> DataFrame:
    return texts.toDF("text").where(F.col("text").isNotNull()).distinct().select("text", words("text").alias("words"))


#: Words in a group at most, and groups that a set is looked up by at most, where sets of a few hundred words are compared.
_GROUP, _GROUPS, _LARGE = 4, 130, 200


def _lookups(least: Fraction) -> list[tuple[int, int, int]]:
    """(first, last, words): pairs that must share first to last words are looked up by groups of so many words."""

    def group(shared: int) -> int:
        spare = int(shared / least) - shared  # words that the larger set may have besides
        return next((k for k in range(min(shared, _GROUP), 1, -1) if comb(spare + k, k) <= _GROUPS), 1)

    runs = [(k, list(run)) for k, run in groupby(range(1, _LARGE + 1), group)]
    return [(run[0], run[-1], k) for k, run in runs] + [(_LARGE + 1, 2**31 - 1, 1)]


def _key(group: Column, first: int) -> Column:
    return F.xxhash64(F.lit(first), group)


def _group_keys(items: Column, k: int, first: int) -> Column:
    """The keys of all groups of k items, each in the items' order."""
    places = F.when(F.size(items) >= k, F.sequence(F.lit(1), F.size(items))).otherwise(F.array().cast("array<int>"))
    found = F.transform(places, lambda i: F.array(i))
    for _ in range(k - 1):
        found = F.flatten(F.transform(found, lambda g: F.transform(
            F.filter(places, lambda i: i > F.element_at(g, -1)), lambda i: F.concat(g, F.array(i)))))
    return F.transform(found, lambda g: _key(F.transform(g, lambda i: F.element_at(items, i)), first))


def _keyed(sets: DataFrame, frequency: DataFrame, least: Fraction, side: str) -> DataFrame:
    """Each text with its words, rarest first, and one row for each group of words that it is looked up by."""
    ranked = sets.select("text", F.explode("words").alias("word")).join(frequency, "word", "left").groupBy("text").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked")
    ).select(F.col("text").alias(side), F.col("ranked.word").alias(f"{side}_words"))
    words, size = F.col(f"{side}_words"), F.size(f"{side}_words")
    fewest = F.expr(f"({least.numerator} * size({side}_words) + {least.denominator - 1}) div {least.denominator}").cast("int")
    keys = []
    for first, last, k in _lookups(least):
        start = F.slice(words, F.lit(1), size - F.greatest(fewest, F.lit(first)) + k)
        keys.append(F.when((size >= first) & (fewest <= last), _group_keys(start, k, first)).otherwise(F.array().cast("array<bigint>")))
    return ranked.withColumn("key", F.explode(F.flatten(F.array(*keys))))


def similar_texts(left: DataFrame, right: DataFrame, least: str = "0.6") -> DataFrame:
    """(left, right, shared_words, similarity) of all pairs of different texts that are similar enough.

    left and right have one text column each.  Similarity is the number of words in both texts by that of words
    in either; it is compared with ``least`` exactly, then rounded half up to 4 places.  NULLs and texts without
    words match nothing.
    """
    limit = Fraction(least)
    p, q = limit.numerator, limit.denominator
    sets = _word_sets(right)
    frequency = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    pairs = _keyed(_word_sets(left), frequency, limit, "left").join(_keyed(sets, frequency, limit, "right"), "key")
    both = pairs.select("key", "left", "right", (F.size("left_words") + F.size("right_words")).alias("sizes"),
                        F.array_intersect("left_words", "right_words").alias("both"))
    needed = F.expr(f"({p} * sizes + {p + q - 1}) div {p + q}")
    # Of all groups that two texts share, the one of their rarest words counts.
    met = F.lit(False)
    for first, last, k in _lookups(limit):
        met = F.when(needed.between(first, last), F.col("key") == _key(F.slice("both", 1, k), first)).otherwise(met)
    shared = F.size("both")
    near = both.where((shared >= needed) & met).select("left", "right", shared.alias("shared_words"), (F.col("sizes") - shared).alias("either"))
    return near.select(
        "left", "right", "shared_words", exact_mean(F.col("shared_words").cast("decimal(10,0)"), "either", 4, 5).alias("similarity")
    )
