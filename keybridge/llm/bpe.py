"""Byte-level BPE encoding in linear time, and decoding through an offset table.

A word's merges are found without merging. Scanning left to right, the encoder takes the longest token
that starts at the current byte and keeps it if it may stand next to the token before it; otherwise it
tries the next shorter token, and with none left it steps back. Two tokens may stand side by side if
merging their joint text would give exactly those two. Whether a sequence is the merge result depends
on its neighbouring pairs alone, so the first complete sequence is the exact encoding. A byte at which
the scan had to step back is never entered again, which keeps the work linear in the word's length.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, types as T

from keybridge.llm.columns import add_columns

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Short words whose encoding a worker remembers; it starts afresh beyond that.
REMEMBERED = 1 << 17


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file: printable bytes stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


def _pieces(spec: dict) -> tuple[dict[int, bytes], dict[str, int]]:
    """(bytes of each merged or single-byte token by id, id of each added token)."""
    letters = _byte_letters()
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in added}, added


class OffsetTable:
    """All tokens' bytes one after the other, with the place where each begins."""

    def __init__(self, text: str) -> None:
        raw, added = _pieces(json.loads(text))
        pieces = raw | {i: t.encode() for t, i in added.items()}
        parts = [pieces.get(i, b"") for i in range(max(pieces, default=-1) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum(list(map(len, parts)), dtype=np.int64)))
        self.bytes = np.frombuffer(b"".join(parts), dtype=np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """The text of packed ids. Bytes that aren't UTF-8 become replacement characters; unknown ids give nothing."""
        tokens, parts = np.frombuffer(ids, dtype="<u4"), []
        tokens = tokens[tokens < len(self.offsets) - 1].astype(np.int64)
        for at in range(0, len(tokens), 1 << 20):
            part = tokens[at : at + (1 << 20)]
            sizes = self.offsets[part + 1] - self.offsets[part]
            ends = np.cumsum(sizes)
            total = int(ends[-1])
            parts.append(self.bytes[np.arange(total) + np.repeat(self.offsets[part] - ends + sizes, sizes)].tobytes())
        return b"".join(parts).decode("utf-8", "replace").encode()


class Vocabulary:
    """A byte-level BPE vocabulary, read from the text of a `tokenizers` JSON file."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        raw, added = _pieces(spec)
        model = spec["model"]
        ids = model["vocab"]
        self.added = {t: np.uint32(i).tobytes() for t, i in added.items()}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

        # order[t]: when t's merge applies (0: a single byte); halves[t]: the two tokens that it joins
        self.joined: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.order = dict.fromkeys(raw, 0)
        for k, merge in enumerate(model["merges"], 1):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            whole = ids[left + right]
            self.joined[ids[left], ids[right]] = whole
            self.halves[whole] = ids[left], ids[right]
            self.order[whole] = k
        self.matcher = ahocorasick.Automaton()
        for i, t in raw.items():
            self.matcher.add_word(t.decode("latin-1"), (len(t), i))
        self.matcher.make_automaton()
        self.token_of = {t: i for i, t in raw.items()}
        self._fits: dict[tuple[int, int], bool] = {}  # the pair-compatibility table, filled as pairs come up
        self._known: dict[str, bytes] = {}
        self._after_space: dict[str, bytes] = {}
        self._split = regex.compile(WORDS)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two tokens gives exactly these two."""
        # Undo merges on both sides of the border, latest first. No pair that meets there may merge
        # before the merge that, in the right history, has just swallowed one of its members.
        order, halves, joined = self.order, self.halves, self.joined
        swallowed = float("inf"), 0
        while True:
            whole = joined.get((left, right))
            if whole is not None and (order[whole], 1) < swallowed:
                return False
            if not order[left] and not order[right]:
                return True
            # At one time, the left merge stands earlier in the text and goes first.
            if order[left] > order[right]:
                swallowed = order[left], 1
                left = halves[left][1]
            else:
                swallowed = order[right], 2
                right = halves[right][0]

    def encode_word(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        if (whole := self.token_of.get(word)) is not None:
            return [whole]  # every token of the vocabulary is the merge result of its own text
        size = len(word)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(size)]  # (token, its end) by first byte, longest last
        for last, (length, token) in self.matcher.iter(word.decode("latin-1")):
            starting[last + 1 - length].append((token, last + 1))
        known, compatible = self._fits, self._compatible
        dead = bytearray(size + 1)
        tokens, places, untried = [-1], [0], [starting[0][:]]
        at = 0
        while at < size:
            before, choices = tokens[-1], untried[-1]
            while choices:
                token, end = choices.pop()
                if dead[end]:
                    continue
                if before >= 0:
                    fits = known.get((before, token))
                    if fits is None:
                        fits = known[before, token] = compatible(before, token)
                    if not fits:
                        continue
                tokens.append(token)
                places.append(end)
                untried.append(starting[end][:] if end < size else [])
                at = end
                break
            else:
                dead[at] = 1
                tokens.pop()
                places.pop()
                untried.pop()
                at = places[-1]
        return tokens[1:]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers. Added tokens in the text count as such."""
        if self.added_pattern is not None and self.added_pattern.search(text):
            return b"".join(self.added.get(part) or self._encode_plain(part) for part in self.added_pattern.split(text) if part)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if "  " in text or text[-1:] == " ":
            return self._encode_words(text)
        # A single space always starts a word, so what stands between spaces can be encoded, and remembered, alone.
        first, *others = text.split(" ")
        known, out = self._after_space, [self._encode_words(first)]
        for part in others:
            ids = known.get(part)
            if ids is None:
                ids = self._encode_words(" " + part)
                if len(part) < 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[part] = ids
            out.append(ids)
        return b"".join(out)

    def _encode_words(self, text: str) -> bytes:
        known, out = self._known, []
        for word in self._split.findall(text):
            ids = known.get(word)
            if ids is None:
                tokens = self.encode_word(word.encode())
                ids = struct.pack(f"<{len(tokens)}I", *tokens)
                if len(word) < 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


_LOADED: dict[int, Vocabulary] = {}


def _load(text: str) -> Vocabulary:
    """The vocabulary, built once in each worker."""
    if (key := hash(text)) not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(text)
    return _LOADED[key]


def _encoder(df: DataFrame, tokenizer_file: str) -> Callable[[list[bytes]], list[pa.Array]]:
    """Turns texts into their numbers of tokens and packed ids."""
    shared = df.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())

    def step(texts: list[bytes]) -> list[pa.Array]:
        vocabulary = _load(shared.value)
        ids = [vocabulary.encode(t.decode("utf-8", "replace")) for t in texts]
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]

    return step


def _decoder(df: DataFrame, tokenizer_file: str) -> Callable[[list[bytes]], list[pa.Array]]:
    """Turns packed ids into texts."""
    shared = df.sparkSession.sparkContext.broadcast(OffsetTable(open(tokenizer_file, encoding="utf-8").read()))
    return lambda ids: [pa.array(map(shared.value.decode, ids), pa.binary())]


def encode(df: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """df with (n_tokens, ids) of every whole text; ids are packed as little-endian unsigned 32-bit integers.

    Each row gives one row; a null or empty text has no tokens. All other columns stay. The tokenizer
    file is read here and sent to the executors (a vocabulary of fixed size, not data).
    """
    return add_columns(df, text_column, _encoder(df, tokenizer_file), T.StructType().add("n_tokens", "long").add("ids", "binary"))


def decode(df: DataFrame, tokenizer_file: str, ids_column: str = "ids", output: str = "decoded") -> DataFrame:
    """df with the text (UTF-8 bytes) of packed token ids as column `output`; null ids give an empty text.

    Special tokens are written out. All other columns stay.
    """
    return add_columns(df, ids_column, _decoder(df, tokenizer_file), T.StructType().add(output, "binary"))


def encode_and_decode(df: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """df with (n_tokens, ids, decoded) of every whole text, as encode and decode give them, in one step for each batch."""
    encoder, decoder = _encoder(df, tokenizer_file), _decoder(df, tokenizer_file)

    def step(texts: list[bytes]) -> list[pa.Array]:
        counts, ids = encoder(texts)
        return [counts, ids, *decoder(ids.to_pylist())]

    return add_columns(df, text_column, step, T.StructType().add("n_tokens", "long").add("ids", "binary").add("decoded", "binary"))
