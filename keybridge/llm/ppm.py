"""Prediction by partial matching: how likely a text is, byte by byte, under contexts counted beforehand.

Each byte is looked for under the last ORDER bytes. Where the trie has not seen it there, the model escapes
to a context one byte shorter, in which the bytes seen under the longer one can be excluded. The escape's
weight is the number of different bytes seen plus whatever the trie left out. A context of two bytes or more
only needs the sequences whose contexts end in the same two bytes, and the counts of all pairs of bytes: so
a large model can be worked out in parts.
"""

from __future__ import annotations

import numpy as np

ORDER = 5
#: Stands before a text as often as ORDER, and after it once; neither byte occurs in UTF-8 text, or it hardly does.
START, END = 0x00, 0xFF

_CHUNK = 1 << 22


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, text) of every byte and end of the texts: the byte and the ORDER bytes before it, as a number."""
    padded = b"".join(bytes([START]) * ORDER + t + bytes([END]) for t in texts)
    data = np.frombuffer(padded, dtype=np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    own = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(own)) + (own + 1) * ORDER
    out = np.zeros(len(own), dtype=np.int64)
    for back in range(ORDER, -1, -1):
        out = (out << 8) | data[at - back]
    return out, own


def in_chunks(texts: list[bytes]):
    """The texts in runs of a few MB; a longer text stands alone. Yields (first text, texts)."""
    begin, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > _CHUNK:
            yield begin, texts[begin:k]
            begin, size = k, 0
        size += len(text)
    if begin < len(texts):
        yield begin, texts[begin:]


def find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, whether there) of each wanted number in a sorted table."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return place, table[place] == wanted


class Trie:
    """The model. levels[k]: the sequences of k + 1 bytes as (sorted numbers, counts); totals[k]: the same of all
    contexts of k bytes, with what was counted under them in all; without them, the levels are complete."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], totals: list[tuple[np.ndarray, np.ndarray]] | None = None) -> None:
        self.sequences, self.log_counts, self.contexts = [], [], []
        self.owners = []  # the context of each sequence
        self.whole, self.escape = [], []  # of a context that is asked first
        self.whole_after, self.escape_after = [], []  # of the context one byte shorter, after an escape from this one
        before = None
        with np.errstate(divide="ignore", invalid="ignore"):
            for k, (sequences, counts) in enumerate(levels):
                counts = counts.astype(np.float64)
                contexts, begins = np.unique(sequences >> 8, return_index=True)
                kept = np.add.reduceat(counts, begins) if len(counts) else np.zeros(0)
                different = np.diff(np.append(begins, len(sequences)))
                left_out = np.zeros(len(contexts))
                if totals is not None and len(contexts):
                    left_out = np.maximum(0, totals[k][1][find(totals[k][0], contexts)[0]] - kept)
                weight = different + left_out
                self.sequences.append(sequences)
                self.log_counts.append(np.log10(counts))
                self.contexts.append(contexts)
                self.owners.append(np.repeat(np.arange(len(contexts)), different))
                self.whole.append(np.log10(kept + weight))
                self.escape.append(np.log10(weight) - np.log10(kept + weight))
                if before is None:
                    self.whole_after.append(np.full(len(contexts), np.log10(max(1, 256 - (different[0] if len(different) else 0)))))
                    self.escape_after.append(np.zeros(len(contexts)))
                else:
                    shorter_contexts, shorter_kept, shorter_different, shorter_left, shorter_sequences, shorter_counts = before
                    up, _ = find(shorter_contexts, contexts & ((1 << 8 * (k - 1)) - 1))
                    same, _ = find(shorter_sequences, sequences & ((1 << 8 * k) - 1))
                    excluded = np.add.reduceat(shorter_counts[same], begins) if len(counts) else np.zeros(0)
                    rest = shorter_kept[up] - excluded
                    more = shorter_different[up] - different + shorter_left[up]
                    self.whole_after.append(np.where(rest > 0, np.log10(rest + more), 0))
                    self.escape_after.append(np.where(rest > 0, np.log10(more) - np.log10(rest + more), 0))
                before = contexts, kept, different, left_out, sequences, counts

    def log10_of(self, wanted: np.ndarray) -> np.ndarray:
        """log10 of the probability of each sequence's last byte after the bytes before it."""
        out = np.zeros(len(wanted))
        open_, asked = np.arange(len(wanted)), np.zeros(len(wanted), dtype=bool)
        longer = np.zeros(len(wanted), dtype=np.int64)  # place of the context escaped from
        for k in range(len(self.sequences) - 1, -1, -1):
            if not len(open_):
                return out
            sequence = wanted[open_] & ((1 << 8 * (k + 1)) - 1)
            place, seen = find(self.sequences[k], sequence)
            context, known = np.zeros(len(sequence), dtype=np.int64), seen.copy()
            context[seen] = self.owners[k][place[seen]]  # the others' contexts have to be looked for
            context[~seen], known[~seen] = find(self.contexts[k], sequence[~seen] >> 8)
            after = asked[open_]
            if k + 1 < len(self.sequences) and len(self.contexts[k + 1]):
                whole = np.where(after, self.whole_after[k + 1][longer[open_]], 0)
                escape = np.where(after, self.escape_after[k + 1][longer[open_]], 0)
            else:
                whole, escape = np.zeros(len(open_)), np.zeros(len(open_))
            first = known & ~after
            if len(self.contexts[k]):
                whole[first], escape[first] = self.whole[k][context[first]], self.escape[k][context[first]]
                out[open_[seen]] += self.log_counts[k][place[seen]] - whole[seen]
            missed = known & ~seen
            out[open_[missed]] += escape[missed]
            longer[open_[missed]] = context[missed]
            asked[open_[missed]] = True
            open_ = open_[~seen]
        root = self.whole_after[0][0] if len(self.whole_after[0]) else np.log10(256)
        out[open_] -= root
        return out
