"""Token counts of texts, without encoding the texts.

A byte-level vocabulary merges within words only, so a text has as many tokens as its words have together.
Blocks of documents list each different word with the documents that hold it. The lists meet by word: there
its tokens are counted once, and only numbers travel back to the documents.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from keybridge.llm.bpe import WORDS
from keybridge.llm.columns import texts_of

#: Bytes of texts, and texts, that one block lists together. A single larger text stands alone.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 23, 1 << 16
#: Characters of a text that are cut into words at a time.
SLICE = 1 << 20
#: Word lists of this many bytes are dealt by block too, so that a very common word doesn't fill one task.
LONG_LIST = 1 << 12
#: (document, occurrences) pairs that are added up before they are sent back.
PENDING = 1 << 19

_ENTRY = np.dtype([("text", "<u2"), ("times", "u1")])
_TOTAL = np.dtype([("text", "<u2"), ("tokens", "<u4")])
_WORDS = regex.compile(WORDS)
_CHUNKS = re.compile(" ?[^ ]+")
_BORDER = re.compile(r"(?<=\S) (?=\S)")


def _numbering() -> defaultdict[str, int]:
    """Gives each new key the next number."""
    return defaultdict(count().__next__)


def chunks(text: str, added: regex.Pattern | None) -> Iterator[list[str]]:
    """The text cut at places where a word ends for certain: mostly at single spaces."""
    if added is not None and added.search(text):
        for part in added.split(text):
            if added.fullmatch(part):
                yield [part]
            elif part:
                yield from chunks(part, None)
        return
    at = 0
    while at < len(text):
        border = _BORDER.search(text, at + SLICE) if len(text) - at > SLICE else None
        end = border.start() if border else len(text)
        part = text[at:end]
        yield _WORDS.findall(part) if "  " in part or part[-1:] == " " else _CHUNKS.findall(part)
        at = end


def _word_lists(texts: list[bytes], added: regex.Pattern | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(different words, where each one's entries end, entries): which texts hold a word, and how often."""
    numbers, found, counts = _numbering(), [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for text in texts:
        parts = [np.fromiter(map(numbers.__getitem__, part), np.int32, len(part)) for part in chunks(text.decode("utf-8", "replace"), added)]
        one, many = np.unique(np.concatenate([found[0], *parts]), return_counts=True)
        found.append(one)
        counts.append(many)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), list(map(len, found[1:])))
    chunk, times = np.concatenate(found), np.concatenate(counts)

    # from chunks to the words that they hold
    words, held, ends = _numbering(), array("i"), np.zeros(len(numbers) + 1, np.int32)
    for k, part in enumerate(numbers):
        inside = [part] if added is not None and added.fullmatch(part) else _WORDS.findall(part)
        held.extend(map(words.__getitem__, inside))
        ends[k + 1] = len(held)
    del numbers, found, counts  # the rest needs their memory
    sizes = ends[chunk + 1] - ends[chunk]
    place = np.arange(sizes.sum(), dtype=np.int32) + np.repeat(ends[chunk] - (np.cumsum(sizes, dtype=np.int32) - sizes), sizes)
    pairs = np.frombuffer(held, np.int32)[place].astype(np.int64) * BLOCK_TEXTS + np.repeat(owner, sizes)
    del place
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    pairs, times = pairs[first], np.add.reduceat(np.repeat(times, sizes)[order], first)

    split = times // 255 + 1  # an entry holds 255 occurrences; more take several entries
    entries = np.empty(split.sum(), _ENTRY)
    entries["text"] = np.repeat(pairs % BLOCK_TEXTS, split)
    entries["times"] = 255
    entries["times"][np.cumsum(split) - 1] = times % 255
    last = np.searchsorted(np.repeat(pairs // BLOCK_TEXTS, split), np.arange(len(words)), side="right")
    return list(words), last, entries


def _binary(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    """One binary value up to each end, counted in elements of data."""
    offsets = np.concatenate(([0], ends * data.dtype.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _rows(words: list[str | None], blocks: np.ndarray, data: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(blocks, pa.int64()), data], ["word", "block", "data"])


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def count_tokens(df: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, n_bytes, n_tokens) of every whole text, one row for each row of df.

    Counts equal those of the `tokenizers` library for the same byte-level vocabulary file, without special
    tokens around the text; special tokens inside it count as one. Null and empty texts have no bytes and no
    tokens. Ids may be null or repeat. df must give the same rows in the same order when it is read again, as
    a stored table does.
    """
    spec = open(tokenizer_file, encoding="utf-8").read()
    special = sorted((t["content"] for t in json.loads(spec).get("added_tokens", [])), key=len, reverse=True)
    added = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
    shared = df.sparkSession.sparkContext.broadcast(spec)  # a vocabulary of fixed size, not data
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, size = batch.column(0), pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            at = 0
            while at < batch.num_rows:
                fitting = int(np.searchsorted(np.cumsum(size[at:]), BLOCK_BYTES, side="right"))
                end = at + min(max(1, fitting), BLOCK_TEXTS)
                # The block's first row has no word: it holds the block's documents.
                documents = pa.RecordBatch.from_arrays([ids[at:end], pa.array(size[at:end])], ["id", "n_bytes"])
                yield _rows([None], np.array([block]), pa.array([_packed(documents)], pa.binary()))
                words, ends, entries = _word_lists(texts_of(batch.slice(at, end - at), 1), added)
                yield _rows(words, np.full(len(words), block), _binary(ends, entries))
                block, at = block + 1, end

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread would keep memory for good
        model = Tokenizer.from_str(shared.value)
        last: dict[str, int] = {}
        waiting, pending = [], 0

        def totals() -> pa.RecordBatch:
            block, text, tokens = (np.concatenate(c) for c in zip(*waiting, strict=True))
            blocks, of = np.unique(block, return_inverse=True)
            pairs, inverse = np.unique(of * BLOCK_TEXTS + text, return_inverse=True)
            out = np.empty(len(pairs), _TOTAL)
            out["text"], out["tokens"] = pairs % BLOCK_TEXTS, np.bincount(inverse, tokens, len(pairs))
            ends = np.searchsorted(pairs // BLOCK_TEXTS, np.arange(len(blocks)), side="right")
            return _rows([""] * len(blocks), blocks, _binary(ends, out))

        for batch in batches:
            heads, lists = batch.filter(batch.column(0).is_null()), batch.filter(batch.column(0).is_valid())
            if heads.num_rows:
                yield heads
            if not lists.num_rows:
                continue
            words = lists.column(0).dictionary_encode()
            names = words.dictionary.to_pylist()
            new = [w for w in names if w not in last]
            last |= {w: len(e.ids) for w, e in zip(new, model.encode_batch(new, add_special_tokens=False), strict=True)}
            tokens = np.fromiter(map(last.__getitem__, names), np.int64, len(names))[words.indices.to_numpy()]
            last = {names[-1]: last[names[-1]]}  # rows come in the order of their words
            entries = np.frombuffer(b"".join(lists.column(2).to_pylist()), _ENTRY)
            sizes = np.fromiter(map(len, lists.column(2).to_pylist()), np.int64, lists.num_rows) // _ENTRY.itemsize
            waiting.append((np.repeat(lists.column(1).to_numpy(), sizes), entries["text"].astype(np.int64), entries["times"] * np.repeat(tokens, sizes)))
            pending += len(entries)
            if pending >= PENDING:
                yield totals()
                waiting, pending = [], 0
        if waiting:
            yield totals()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks come one after the other, each with its documents first.
        documents, tokens = None, np.empty(0, np.int64)
        counted = lambda: pa.RecordBatch.from_arrays([*documents.columns, pa.array(tokens)], [id_column, "n_bytes", "n_tokens"])
        for batch in batches:
            for word, data in zip(batch.column(0), batch.column(2), strict=True):
                if word.is_valid:
                    sums = np.frombuffer(data.as_buffer(), _TOTAL)
                    tokens += np.bincount(sums["text"], sums["tokens"], len(tokens)).astype(np.int64)
                    continue
                if documents is not None:
                    yield counted()
                documents = pa.ipc.open_stream(data.as_buffer()).read_next_batch()
                tokens = np.zeros(documents.num_rows, np.int64)
        if documents is not None:
            yield counted()

    row = "word string, block long, data binary"
    lists = rows.mapInArrow(listed, row)
    apart = F.when(F.col("word").isNull() | (F.octet_length("data") > LONG_LIST), F.col("block"))
    totals = lists.repartition("word", apart).sortWithinPartitions("word").mapInArrow(weighed, row)
    return totals.repartition("block").sortWithinPartitions("block", "word").mapInArrow(summed, f"`{id_column}` {kind}, n_bytes long, n_tokens long")
