"""The language of web pages, from all the evidence that a page brings.

The text's likelihood under each language is fused, by Bayes' rule, with the language that the markup
declares, the suffix of the address, and what is known of the host. A host with few pages says little, so
its shares are smoothed towards those of its domain, and these towards those of all pages.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from keybridge.llm.columns import add_columns, map_batches, stored, utf8

#: Cells that three-byte sequences are counted in, for each language.
CELLS = 1 << 18
#: Neighbouring sequences overlap, so together they count for less than their product.
INDEPENDENCE = 1 / 3
#: Pages that the next wider group counts for when a share is smoothed.
SMOOTHING = 5.0

_HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", re.S | re.I)
_DECLARED = re.compile(rb"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})", re.I)


def _cells(text: bytes) -> np.ndarray:
    """The cell of every three-byte sequence, in lower case, with a blank at both ends."""
    data = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", dtype=np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(14)


def train(df: DataFrame, language_column: str = "lang", text_column: str = "text") -> tuple[list[str], np.ndarray]:
    """(languages, log-probability of each cell under each), from all texts that have a language."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: dict[str, np.ndarray] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            cells = _cells(text)
            if language not in counts:
                counts[language] = np.zeros(CELLS, dtype=np.int64)
            if len(cells) > CELLS:
                counts[language] += np.bincount(cells, minlength=CELLS)
            else:
                np.add.at(counts[language], cells, 1)
        names, cells, n = [], [], []
        for language, found in counts.items():
            at = np.flatnonzero(found)
            names += [language] * len(at)
            cells.append(at)
            n.append(found[at])
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(cells)), pa.array(np.concatenate(n))], ["lang", "cell", "n"])

    rows = df.where(F.col(language_column).isNotNull()).select(F.col(language_column).alias("lang"), utf8(text_column).alias("text"))
    found = map_batches(rows, step, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((len(languages), CELLS), 0.5)
    table[np.searchsorted(languages, found["lang"]), found["cell"]] += found["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _shares(guesses: DataFrame, languages: list[str], keys: list[str]) -> DataFrame:
    """(keys, an array with the number of pages of each language), from the pages' text evidence."""
    sums = [F.sum(F.col("evidence")[k]).alias(f"_{k}") for k in range(len(languages))]
    return guesses.groupBy(*keys).agg(*sums).select(*keys, F.array(*(f"_{k}" for k in range(len(languages)))).alias(f"{keys[-1]}_pages"))


def page_languages(
    pages: DataFrame, documents: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """(id_column, lang, probability, text_lang, declared) of every page.

    documents (text, lang) teach what each language looks like. text_lang goes by the text alone; declared
    is what the markup says, in lower case, or null. A page without text goes by the rest of its evidence.
    lang is null if no document has a language. Null addresses share one unknown host.
    """
    languages, table = train(documents)
    if not languages:
        empty = F.lit(None).cast("string")
        return pages.select(id_column, empty.alias("lang"), F.lit(None).cast("double").alias("probability"), empty.alias("text_lang"), empty.alias("declared"))
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def step(texts: list[bytes]) -> list[pa.Array]:
        evidence, declared = [], []
        for html in texts:
            found = _DECLARED.search(html)
            declared.append(found[1].decode().lower() if found else None)
            cells = _cells(_HIDDEN.sub(b" ", html))
            score = shared.value[:, cells].sum(axis=1, dtype=np.float64) * INDEPENDENCE if len(cells) > 1 else np.zeros(len(languages))
            likely = np.exp(score - score.max())
            evidence.append((likely / likely.sum()).tolist())
        return [pa.array(evidence, pa.list_(pa.float64())), pa.array(declared, pa.string())]

    host = F.lower(F.coalesce(F.regexp_extract(url_column, r"^\w+://([^/:?#]+)", 1), F.lit("")))
    read = add_columns(
        pages.select(F.col(id_column).alias("id"), host.alias("host"), F.col(html_column).alias("html")),
        "html", step, T.StructType().add("evidence", T.ArrayType(T.DoubleType())).add("declared", "string"),
    ).drop("html")
    domain = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    read = stored(read.withColumn("domain", domain).withColumn("suffix", F.substring_index("host", ".", -1)), "page-evidence")

    def smoothed(pages_of: Column, wider: Column) -> Column:
        """Shares of the languages in a group without the page itself, drawn towards a wider group's."""
        own = F.zip_with(F.coalesce(pages_of, F.array(*[F.lit(0.0)] * len(languages))), F.col("evidence"), lambda n, e: F.greatest(n - e, F.lit(0.0)))
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, wider, lambda n, w: (n + SMOOTHING * w) / (total + SMOOTHING))

    even = F.array(*[F.lit(1 / len(languages))] * len(languages))
    everywhere = _shares(read.withColumn("all", F.lit(1)), languages, ["all"])
    row = (
        read.withColumn("all", F.lit(1)).join(F.broadcast(everywhere), "all")
        .join(_shares(read, languages, ["suffix"]), "suffix")
        .join(_shares(read, languages, ["domain"]), "domain")
        .join(_shares(read, languages, ["host"]), "host")
        .join(_shares(read.where("declared is not null"), languages, ["declared"]), "declared", "left")
        .withColumn("overall", smoothed(F.col("all_pages"), even))
        .withColumn("by_suffix", smoothed(F.col("suffix_pages"), F.col("overall")))
        .withColumn("by_domain", smoothed(F.col("domain_pages"), F.col("by_suffix")))
        .withColumn("prior", smoothed(F.col("host_pages"), F.col("by_domain")))
        # What a declaration adds: how much more frequent each language is under it than overall
        .withColumn("said", F.when(F.col("declared").isNull(), F.col("overall")).otherwise(smoothed(F.col("declared_pages"), F.col("overall"))))
        .withColumn("weight", F.zip_with(F.zip_with("evidence", "prior", lambda e, p: e * p), F.zip_with("said", "overall", lambda s, o: s / o), lambda a, b: a * b))
    )
    names = F.array(*map(F.lit, languages))
    best = lambda weights: F.element_at(names, F.array_position(weights, F.array_max(weights)).cast("int"))
    return row.select(
        F.col("id").alias(id_column),
        best(F.col("weight")).alias("lang"),
        (F.array_max("weight") / F.aggregate("weight", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
        best(F.col("evidence")).alias("text_lang"),
        "declared",
    )
