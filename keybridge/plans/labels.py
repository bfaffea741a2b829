"""Ingredients as branded food labels name them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ingredients(text: Column | str) -> Column:
    """The ingredients that a label names, in order, repeats included.

    Commas and round or square brackets part them, at any depth.  What stands before a colon is a heading.
    Case, white space, and full stops and double quotes at the ends don't matter.
    """

    def name(piece: Column) -> Column:
        named = F.lower(F.substring_index(piece, ":", -1))
        return F.regexp_replace(F.regexp_replace(named, r"\p{IsWhite_Space}+", " "), r'^[ ."]+|[ ."]+$', "")

    return F.filter(F.transform(F.split(text, r"[,()\[\]]"), name), lambda n: n != "")


def ingredient_index(branded: DataFrame) -> DataFrame:
    """(ingredient, foods, main_foods): foods that name it anywhere, and foods that name it first."""
    named = branded.select(ingredients("ingredients").alias("names"))
    each = named.select(F.posexplode(F.array_distinct("names")).alias("place", "ingredient"))
    return each.groupBy("ingredient").agg(F.count(F.lit(1)).alias("foods"), F.count_if(F.col("place") == 0).alias("main_foods"))
