"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: a piece of text is cut in half until the halves are short, the halves are encoded, and two
neighbours are joined by re-encoding a window around their boundary. The window grows until the tokens on either
side of it are stable. That is decidable locally: a sequence of tokens is the encoding of its bytes exactly if every
pair of adjacent tokens is the encoding of the pair's bytes. So once the pairs at both edges of the window pass, all
tokens outside stay as they are. Work and memory thus stay close to linear even for a single piece
of millions of letters, where plain pairwise merging is quadratic. Decoding concatenates bytes up the same tree.

Token ids are kept as packed little-endian unsigned 32-bit integers in one binary column, the layout of training token
files; ``F.length(column) / 4`` is their number.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.llm.text import small_batches, table, text_or_empty
from tablestage.operators.shipping import ship_package

#: How text is cut into pieces that are encoded separately; it belongs to the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Byte strings up to this length are merged directly.
LEAF_BYTES = 24
#: Longer windows are merged with a queue of pairs.
LONG_BYTES = 200
#: Encoded pieces remembered by each worker; the memory is emptied when full.
REMEMBERED_PIECES = 400_000


class ByteBpe:
    """Encoder and decoder for one table of token ranks (token bytes to id; a lower id merges first)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, list[int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """The encoding of a byte string: join the adjacent pair of lowest rank, leftmost first, until none is left."""
        if len(data) > LONG_BYTES:
            return self.merge_long(data)
        get = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get(data[i : i + 2]) for i in range(len(data) - 1)]
        while True:
            best = min((r for r in ranks if r is not None), default=None)
            if best is None:
                return [self.ranks[p] for p in parts]
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = get(parts[i - 1] + parts[i])
            if i < len(ranks):
                ranks[i] = get(parts[i] + parts[i + 1])

    def merge_long(self, data: bytes) -> list[int]:
        """As ``merge``, with the pairs in a queue, for windows that had to grow far (runs of one letter do that)."""
        get, size = self.ranks.get, len(data)
        ends = list(range(1, size + 1))  # where the part starting at i ends; 0 once it has been joined to an earlier one
        before = list(range(-1, size - 1))
        queue = [(rank, i, i + 2) for i in range(size - 1) if (rank := get(data[i : i + 2])) is not None]
        heapify(queue)
        while queue:
            _, i, end = heappop(queue)
            middle = ends[i]
            if not middle or middle >= size or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[i], ends[middle] = end, 0
            if end < size:
                before[end] = i
                if (rank := get(data[i : ends[end]])) is not None:
                    heappush(queue, (rank, i, ends[end]))
            if i and (rank := get(data[before[i] : end])) is not None:
                heappush(queue, (rank, before[i], end))
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[data[i : ends[i]]])
            i = ends[i]
        return ids

    def stable(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens are the encoding of their bytes."""
        pair = (left, right)
        if pair not in self.pairs:
            if len(self.pairs) >= REMEMBERED_PIECES:
                self.pairs.clear()
            self.pairs[pair] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return self.pairs[pair]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbours' bytes, from their encodings."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            window = self.merge(b"".join(self.tokens[t] for t in left[-i:] + right[:j]))
            wider_left = i < len(left) and not self.stable(left[-i - 1], window[0])
            wider_right = j < len(right) and not self.stable(window[-1], right[j])
            if not wider_left and not wider_right:
                return left[:-i] + window + right[j:]
            i = min(len(left), i * 2) if wider_left else i
            j = min(len(right), j * 2) if wider_right else j

    def reduce(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pieces(text):
            found = self.known.get(piece)
            if found is None:
                data = piece.encode("utf-8", "replace")
                whole = self.ranks.get(data)
                found = [whole] if whole is not None else self.reduce(data)
                if len(self.known) >= REMEMBERED_PIECES:
                    self.known.clear()
                if len(piece) <= 64:
                    self.known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= 4096:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes, pattern: str) -> ByteBpe:
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)


def _with_column(df: DataFrame, source: str, name: str, convert, ranks_path: str, pattern: str) -> DataFrame:
    """``df`` with the binary column ``name`` made from ``source``, one Arrow batch at a time.

    The rank file is read here and sent to the workers, which need not see the path; its size is the vocabulary's.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c != name and c != source], F.col(f"`{source}`"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value, pattern)
        for batch in small_batches(batches):
            made = pa.array([convert(codec, x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, name])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(name, T.BinaryType())]))


def _encode(codec: ByteBpe, text: str | None) -> bytes:
    return np.array(codec.encode(text or ""), dtype="<u4").tobytes()


def _decode(codec: ByteBpe, packed: bytes | None) -> bytes:
    return codec.decode(np.frombuffer(packed or b"", dtype="<u4").tolist())


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the packed token ids of every whole text; null counts as empty text and gives no ids.

    Special tokens are ordinary text here. An input column already named ``ids`` is replaced; all others are kept.
    """
    return _with_column(df, text, ids, _encode, ranks_path, pattern)


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null counts as no ids. Ids outside the vocabulary fail."""
    return _with_column(df, ids, data, _decode, ranks_path, SPLIT_PATTERN)


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the token count with digests of ids and decoded bytes."""
    path = ranks_path or default_ranks()
    docs = table(spark, data_dir, "documents").select("doc_id", text_or_empty(F.col("text")).alias("text"))
    coded = encode(docs, path).select("doc_id", "token_ids")
    return decode(coded, path).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
