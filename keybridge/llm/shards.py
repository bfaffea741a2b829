"""Writes a corpus as token shards in training order.

Texts are encoded, joined and cut into sequences of one length. A keyed permutation gives every sequence
its slot in the training order without any table: a Feistel network permutes a power of four, and numbers
beyond the last sequence are permuted again until they fall inside. A shard holds a range of slots, one
after the other and each equally long, so a reader finds slot s at byte (s - first slot) * stride.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from keybridge.llm.bpe import WORDS
from keybridge.llm.columns import stored, utf8
from keybridge.session import new_run_dir

#: Tokens in a sequence, bytes in a token, and sequences in a shard.
LENGTH, WIDTH, SHARD = 2048, 2, 4096
ROUNDS = 6

#: Bytes of texts that are encoded together. A single larger text stands alone.
BLOCK = 1 << 24
#: A space that may not start a word: one before other white space, or at the end.
_UNCLEAR = r" [\s\v\x{85}\p{Z}]| $"


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each number from 0 to total - 1: another such number, each taken once."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, open_ = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (_mix(right, key * ROUNDS + turn & (1 << 62) - 1) & mask)
        out[open_] = (left << half) | right
        open_ = open_[out[open_] >= total]
    return out.astype(np.int64)


class _Pieces:
    """Encodes whole texts with the vocabulary of a rank file's text. `end` is the token that ends a text.

    A space before a character that isn't white space always starts a word. So texts are cut at their spaces,
    and each different piece is encoded once for all texts that come together.
    """

    def __init__(self, ranks: str) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens={})
        self.end = len(table)
        self.bytes = np.zeros(max(table.values(), default=0) + 1, np.int64)
        self.bytes[list(table.values())] = list(map(len, table))

    def _cut(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(tokens of all different pieces, where each piece's tokens end, pieces of the texts one after the other, where each text begins)."""
        encode, n = self.encoding.encode_ordinary, len(texts)
        decoded = pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
        unclear = pc.match_substring_regex(decoded, _UNCLEAR)  # these stay whole
        parts = pc.split_pattern(pc.if_else(unclear, "", decoded), " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        firsts = pc.if_else(unclear, decoded, parts.values.take(pa.array(offsets[:-1])))
        others = np.ones(len(parts.values), dtype=bool)
        others[offsets[:-1]] = False
        coded = parts.values.filter(pa.array(others)).dictionary_encode()

        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")[0].as_py()
        different = np.array(encode(" " + joined) if len(coded.dictionary) else [], dtype="<u2")
        borders = np.cumsum(pc.binary_length(coded.dictionary).to_numpy() + 1)
        ends = np.searchsorted(np.cumsum(self.bytes[different]), borders, side="right")
        own = [np.array(encode(t), dtype="<u2") for t in firsts.to_pylist()]
        pool = np.concatenate((different, *own, np.array([self.end], "<u2")))
        ends = np.concatenate((ends, len(different) + np.cumsum([*map(len, own), 1])))

        begins = offsets[:-1] + np.arange(n)  # each text has its end token as one more piece
        pieces = np.full(len(parts.values) + n, len(ends) - 1, np.int32)
        pieces[begins] = len(coded.dictionary) + np.arange(n)
        pieces[np.flatnonzero(others) + np.repeat(np.arange(n), np.diff(offsets) - 1)] = coded.indices.to_numpy()
        return pool, ends.astype(np.int32), pieces, begins

    def count(self, texts: list[bytes]) -> int:
        """How many tokens all texts have together, with those that end them."""
        _, ends, pieces, _ = self._cut(texts)
        return int(np.diff(ends, prepend=0)[pieces].sum())

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(the texts' tokens one after the other, each text closed by the end token; where each text begins)."""
        pool, ends, pieces, begins = self._cut(texts)
        sizes = np.diff(ends, prepend=0)[pieces]
        after = np.cumsum(sizes, dtype=np.int32)
        return pool[np.arange(after[-1], dtype=np.int32) + np.repeat(ends[pieces] - after, sizes)], (after - sizes)[begins]


_LOADED: dict[str, _Pieces] = {}


def _pieces(ranks: str) -> _Pieces:
    """The encoder for a rank file's text; built once in each worker."""
    if ranks not in _LOADED:
        _LOADED[ranks] = _Pieces(ranks)
    return _LOADED[ranks]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about BLOCK bytes. None is empty."""
    for batch in batches:
        rows = max(1, batch.num_rows * BLOCK // max(batch.nbytes, BLOCK))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def write_shards(
    df: DataFrame, ranks_file: str, key: int = 1, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, per_shard: int = SHARD
) -> DataFrame:
    """Writes all texts as shards; (slot, path, position, n_tokens, first id) of every sequence.

    path and position tell where the sequence's tokens stand: `length` unsigned 16-bit integers, of which
    n_tokens are filled and the rest are the end token. The texts of a partition of df follow each other,
    each closed by the end token; null texts count as empty. Shards are new files in the folder that
    executors share; a task that is run again writes its shards anew and only then gives them their names.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(open(ranks_file, encoding="ascii").read())
    rows = df.select(df[id_column].alias("id"), utf8(text_column).alias("text"), F.spark_partition_id().alias("part"))
    kind = dict(rows.dtypes)["id"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = 0, None
        for batch in _slices(batches):
            tokens += _pieces(shared.value).count(batch.column(1).to_pylist())
            part = batch.column(2)[0].as_py()
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n": pa.array([-(-tokens // length)], pa.int64())})

    sizes = {r["part"]: r["n"] for r in rows.mapInArrow(count, "part int, n long").collect()}  # one row for each partition
    total = sum(sizes.values())
    first = dict(zip(sorted(sizes), accumulate((sizes[p] for p in sorted(sizes)), initial=0), strict=False))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, owner, done, part = np.empty(0, "<u2"), None, 0, None

        def out(tokens: np.ndarray, owners: list, filled: int) -> pa.RecordBatch:
            n = len(tokens) // length
            slots = permute(np.arange(first[part] + done, first[part] + done + n), total, key)
            full = np.full(n, length)
            full[-1] = filled
            data = tokens.tobytes()
            stride = length * WIDTH
            return pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array(full), pa.array(owners, schema_id), pa.array([data[k * stride : (k + 1) * stride] for k in range(n)], pa.binary())],
                ["slot", "n_tokens", "id", "tokens"],
            )

        for batch in _slices(batches):
            schema_id, part = batch.schema.field(0).type, batch.column(2)[0].as_py()
            ids = batch.column(0).to_pylist()
            found, begins = _pieces(shared.value).tokens(batch.column(1).to_pylist())
            begins, tokens = begins + len(rest), np.concatenate((rest, found))
            n = len(tokens) // length
            owned = np.searchsorted(begins, np.arange(n + 1) * length, side="right") - 1
            owners = [ids[k] if k >= 0 else owner for k in owned]
            if n:
                yield out(tokens[: n * length], owners[:n], length)
                done += n
            rest, owner = tokens[n * length :].copy(), owners[n]
        if len(rest):
            end = _pieces(shared.value).end
            yield out(np.concatenate((rest, np.full(length - len(rest), end, "<u2"))), [owner], len(rest))
            done += 1
        if part is not None and done != sizes[part]:
            raise RuntimeError("the texts were dealt to partitions in another way the second time; store them first")

    sequences = rows.mapInArrow(cut, f"slot long, n_tokens long, id {kind}, tokens binary")
    folder = new_run_dir(spark, "token-shards")
    folder = folder if ":/" in folder else f"file://{folder}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        shard, file, draft = -1, None, ""

        def close() -> None:
            if file is not None:
                file.close()
                store.move(draft, f"{base}/{shard:08d}.bin")

        for batch in batches:
            slots = batch.column(0).to_numpy()
            for slot, tokens in zip(slots.tolist(), batch.column(3), strict=True):
                if slot // per_shard != shard:
                    close()
                    shard, draft = slot // per_shard, f"{base}/{uuid.uuid4().hex}"
                    file = store.open_output_stream(draft)
                file.write(tokens.as_buffer())
            names = [f"{folder}/{s:08d}.bin" for s in (slots // per_shard).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(slots % per_shard * (length * WIDTH)), batch.column(1), batch.column(2)],
                ["slot", "path", "position", "n_tokens", "id"],
            )
        close()

    shards = max(1, -(-total // per_shard))
    ordered = sequences.repartitionById(shards, F.floor(F.col("slot") / per_shard).cast("int")).sortWithinPartitions("slot")
    written = ordered.mapInArrow(write, f"slot long, path string, position long, n_tokens long, id {kind}")
    return stored(written, "token-slots").withColumnRenamed("id", f"first_{id_column}")
