"""Licence statements in texts, through a positional index of rare licence words.

Each template is a statement, or the start of a notice, with a key phrase that must be there. It is looked for by the rarest word
of that phrase (by the number of texts of the whole corpus that have it), wherever a text has this word. That
places the template over the text; its other words are then compared at their relative positions. All of it
is column expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from keybridge.llm.columns import stored

#: Phrases whose every place is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Labels and statements; the key phrase stands between brackets.
TEMPLATES = [
    ("apache", "licensed under the [apache license] version"),
    ("bsd", "redistribution and use in [source and binary forms] with or without modification"),
    ("cc-by-nc", "licensed under [cc by nc]"),
    ("cc-by-nd", "licensed under [cc by nd]"),
    ("cc-by-sa", "licensed under [cc by sa]"),
    ("gpl", "licensed under the [gnu general public license] version"),
    ("isc", "permission to use copy modify and or distribute this [software for any purpose with or without fee] is hereby granted"),
    ("lgpl", "licensed under the [gnu lesser general public license] version"),
    ("mit", "released under the [mit license]"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this [software and associated documentation files]"),
    ("mpl", "subject to the terms of the [mozilla public license] version"),
    ("public-domain", "free and unencumbered software [released into the public domain]"),
    *((label, f"[spdx license identifier {label}]") for label in ("apache", "bsd", "gpl", "isc", "lgpl", "mit", "mpl")),
]
#: Words too common to look for. Their places in a template may hold anything.
PASSED_OVER = {"a", "and", "any", "for", "in", "into", "is", "of", "or", "person", "the", "this", "to", "use", "with"}
#: The share of a template's words that must agree.
AGREEING = 0.5

#: What stands between words: every ASCII character but a-z and 0-9.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates() -> list[tuple[str, list[tuple[int, str, bool]]]]:
    """(label, its words as (place, word, whether in the key phrase)) of each template."""
    out = []
    for label, statement in TEMPLATES:
        key, words = False, []
        for place, word in enumerate(statement.split()):
            key |= word.startswith("[")
            if (bare := word.strip("[]")) not in PASSED_OVER:
                words.append((place, bare, key))
            key &= not word.endswith("]")
        out.append((label, words))
    return out


def _vocabulary() -> list[str]:
    return sorted({w for _, words in _templates() for _, w, _ in words} | {w for p in PHRASES for w in p.split()})


def _starts_of(hits: Column, phrase: str, label: str) -> Column:
    """(at, label) of every place where the phrase's words stand one after the other."""
    first, *others = phrase.split()

    def stands(hit: Column, k: Column) -> Column:
        here = hit["word"] == first
        for n, word in enumerate(others, 1):
            after = F.get(hits, k + n)
            here &= F.coalesce((after["word"] == word) & (after["at"] == hit["at"] + n), F.lit(False))
        return here

    return F.transform(F.filter(hits, stands), lambda hit: F.struct(hit["at"].alias("at"), F.lit(label).alias("label")))


def _rarest(words: list[tuple[int, str, bool]], texts_with: dict[str, int]) -> int:
    """Which of a template's words is the rarest of its key phrase."""
    return min((n for n, (_, _, key) in enumerate(words) if key), key=lambda n: texts_with.get(words[n][1], 0))


def _around(hits: Column, k: Column) -> Column:
    """The k-th hit, and all hits that a template over it can reach: no two stand at the same place."""
    reach = max(words[-1][0] for _, words in _templates())
    begin = F.greatest(k - reach, F.lit(0))
    return F.struct(F.get(hits, k).alias("here"), F.slice(hits, begin + 1, k - begin + 1 + reach).alias("near"))


def _placed(around: Column, texts_with: dict[str, int]) -> Column:
    """(label, share) of the templates that agree with the text when the hit is their rarest key word."""
    here, options = around["here"], []
    for label, words in _templates():
        own = _rarest(words, texts_with)
        place, word, _ = words[own]
        agree, key = F.lit(0), F.lit(True)
        for other, text, needed in words:
            expected = F.struct((here["at"] + (other - place)).alias("at"), F.lit(text).alias("word"))
            same = F.array_contains(around["near"], expected)
            agree += same.cast("int")
            if needed:
                key &= same
        share = agree / len(words)
        options.append(F.when((here["word"] == word) & key & (share >= AGREEING), F.struct(F.lit(label).alias("label"), share.alias("share"))))
    return F.array(*options)


def license_statements(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, n_words, n_base, first_word, last_word, base_labels, labels, score) of every whole text.

    Letters A-Z are lowered; words are runs of digits, letters a-z and characters beyond ASCII. n_base counts
    all places of PHRASES, first_word and last_word are their smallest and largest start (null without any),
    base_labels their labels; labels adds those of the templates. Both are sorted and joined by commas. score
    is the largest share of a template's words that agree, 1 for a phrase and 0 without either. A null text
    counts as empty. Each row gives one row.
    """
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    vocabulary = _vocabulary()
    words = F.array_remove(F.split(text, BREAKS), "")
    marked = F.transform(F.col("words"), lambda w, k: F.when(w.isin(vocabulary), F.struct(k.alias("at"), w.alias("word"))))
    found = stored(
        df.select(F.col(id_column).alias("id"), words.alias("words")).select(
            "id", F.size("words").cast("long").alias("n_words"), F.filter(marked, lambda x: x.isNotNull()).alias("hits")
        ),
        "license-words",
    )
    # How many texts have each licence word: at most as many rows as the vocabulary has words
    known = found.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count().collect()
    texts_with = {r["word"]: r["count"] for r in known}
    rarest = sorted({words[_rarest(words, texts_with)][1] for _, words in _templates()})

    hits = F.col("hits")
    looked_up = F.filter(F.transform(hits, lambda h, k: F.when(h["word"].isin(rarest), _around(hits, k))), lambda x: x.isNotNull())
    placed = F.filter(F.flatten(F.transform(looked_up, lambda x: _placed(x, texts_with))), lambda x: x.isNotNull())
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (
        found.withColumn("base", F.concat(*(_starts_of(hits, p, label) for p, label in PHRASES.items())))
        .withColumn("placed", placed)
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.at").cast("long").alias("first_word"),
            F.array_max("base.at").cast("long").alias("last_word"),
            joined(F.col("base.label")).alias("base_labels"),
            joined(F.concat("base.label", "placed.label")).alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("placed.share"), F.lit(0.0))).alias("score"),
        )
    )
