"""Scoring text with an interpolated n-gram model.

A word's probability mixes maximum-likelihood estimates from longer and shorter contexts. How far each is trusted
depends on how often its context was seen, so the mixture weights are learned per frequency bucket, by expectation
maximisation on held-out counts: those of training documents that were kept out of the estimates (deleted interpolation).

All n-gram counts are exact and stay distributed. Documents are packed where they are read, many to a row. Every pack
counts its own distinct n-grams, the counts meet in hash ranges where they are summed over all packs, and each pack gets
back the totals of just the n-grams it holds. Keys and counts travel as compressed arrays, a frequent word once per pack,
so neither a frequent word nor a large corpus piles up anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.llm.text import release_memory, small_batches, stored, table, words
from tablestage.operators.shipping import ship_package

#: Longest n-grams.
ORDER = 2
#: Words per pack of documents; a pack ends with the document that reaches it.
PACK_WORDS = 1_500_000
#: n-gram keys that meet in one hash range, at most; more text makes more ranges.
RANGE_KEYS = 1_500_000

#: Context frequencies 1, 2-3, 4-7, ... share their mixture weights.
FREQUENCY_BUCKETS = 24
#: Held-out probabilities are summed up on a grid of this many steps per factor of ten.
_GRID = 8
_FLOOR = -10.0

_END, _START = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def ngram_keys(tokens: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1 to ``order`` a 64-bit key of the n-gram ending at every token; texts begin with start marks.

    ``tokens`` holds texts one after another, each ended by an end mark; ``starts`` says where they begin.
    """
    place = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    keys = [tokens]
    for n in range(1, order):
        earlier = np.full(len(tokens), _START)
        inside = place >= n
        earlier[inside] = tokens[np.flatnonzero(inside) - n]
        mixed = (keys[-1] ^ (keys[-1] >> np.uint64(29))) * _MIX + earlier * np.uint64(2 * n + 1)
        keys.append(mixed ^ (mixed >> np.uint64(32)))
    return keys


def _squeeze(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: as narrow as they allow, with bytes of equal weight side by side, compressed."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    planes = np.ascontiguousarray(values.astype(kind)).view(np.uint8).reshape(-1, kind.itemsize).T
    return bytes([kind.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def _expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"<u{data[0]}").ravel()


def _squeeze_sorted(keys: np.ndarray) -> bytes:
    return _squeeze(np.diff(keys, prepend=np.uint64(0)))


def _expand_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_expand(data), dtype=np.uint64)


def _pack_documents(pack_words: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows ``doc_id, fold, hashes`` become rows of many documents, whose words point into a common list."""
        held, waiting, number = [], 0, TaskContext.get().partitionId() << 24
        for batch in chain(small_batches(batches), [None]):
            if batch is not None and batch.num_rows:
                held.append(batch)
                waiting += len(batch.column(2).flatten())
            if held and (batch is None or waiting >= pack_words):
                docs = pa.Table.from_batches(held).combine_chunks()
                hashes = docs.column(2).combine_chunks()
                sizes = np.diff(hashes.offsets.to_numpy())
                distinct, tokens = np.unique(hashes.flatten().to_numpy().view(np.uint64), return_inverse=True)
                packed = [_squeeze(docs.column(1).to_numpy()), _squeeze(sizes), _squeeze_sorted(distinct), _squeeze(tokens)]
                ids = docs.column(0).combine_chunks()
                ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                columns = [pa.array([number], pa.int64()), ids, *[pa.array([x], pa.binary()) for x in packed]]
                yield pa.RecordBatch.from_arrays(columns, names=["pack", "doc_ids", "folds", "sizes", "words", "tokens"])
                held, waiting, number = [], 0, number + 1

    return pack


class Pack:
    """The n-grams of a pack of documents."""

    def __init__(self, row, order: int):
        self.folds = _expand(row.folds)
        self.lengths = _expand(row.sizes).astype(np.int64) + 1  # every text has an end mark
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.tokens = np.full(self.starts[-1], _END)
        word = np.ones(len(self.tokens), dtype=bool)
        word[self.starts[1:] - 1] = False
        self.tokens[word] = _expand_sorted(row.words)[_expand(row.tokens)]
        self.keys = ngram_keys(self.tokens, self.starts, order)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts[:-1])


def _count_packs(order: int, ranges: int):
    starts = np.array([(r << 64) // ranges for r in range(ranges)], dtype=np.uint64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each pack's distinct n-grams with their counts in fitted and held-out texts, by order and hash range."""
        for row in chain.from_iterable(batch.itertuples(index=False) for batch in batches):
            pack = Pack(row, order)
            fold = np.repeat(pack.folds, pack.lengths)
            for n, keys in enumerate(pack.keys, 1):
                distinct, at = np.unique(keys, return_inverse=True)
                fitted, held = (np.bincount(at, fold == f, len(distinct)).astype(np.int64) for f in (0, 1))
                cuts = [*np.searchsorted(distinct, starts), len(distinct)]
                rows = [
                    (n, r, row.pack, _squeeze_sorted(distinct[a:b]), _squeeze(fitted[a:b]), _squeeze(held[a:b]))
                    for r, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    if b > a
                ]
                yield pd.DataFrame(rows, columns=["n", "range", "pack", "keys", "fitted", "held"])

    return count


def _sum_range(parts: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one hash range over all packs, and answer each pack in the order of its keys."""
    keys = [_expand_sorted(k) for k in parts["keys"]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = [np.bincount(at, np.concatenate([_expand(c) for c in parts[name]]), len(distinct)) for name in ("fitted", "held")]
    answers = {
        name: [_squeeze(c) for c in np.split(total[at].astype(np.int64), ends)]
        for name, total in zip(("fitted", "held"), totals, strict=True)
    }
    # One of the answers also reports how many different n-grams of training texts the range holds.
    seen = np.zeros(len(parts), dtype=np.int64)
    seen[0] = np.count_nonzero(totals[0] + totals[1])
    release_memory()
    return parts[["n", "range", "pack"]].assign(**answers, distinct=seen)


def _looked_up(pack: Pack, answers: pd.DataFrame) -> list[list[np.ndarray]]:
    """For every n, fitted and held-out counts of the n-gram at each token."""
    found = []
    for n, keys in enumerate(pack.keys, 1):
        replies = answers[answers["n"] == n].sort_values("range")
        _, at = np.unique(keys, return_inverse=True)
        found.append([np.concatenate([_expand(c) for c in replies[name]]).astype(np.int64)[at] for name in ("fitted", "held")])
    return found


def _contexts(pack: Pack, counts: list[np.ndarray], texts: int) -> list[np.ndarray]:
    """How often each token's context of 1, 2, ... words was seen: the count of the n-gram that ends one token earlier."""
    first = np.zeros(len(pack.tokens), dtype=bool)
    first[pack.starts[:-1]] = True
    return [np.where(first, texts, np.concatenate([[0], c[:-1]])) for c in counts[:-1]]


def _estimates(counts: list[np.ndarray], contexts: list[np.ndarray], total: int, vocabulary: int) -> np.ndarray:
    """Per token: the uniform probability, then the maximum-likelihood estimate of every order."""
    parts = [np.full(len(counts[0]), 1 / (vocabulary + 1)), counts[0] / max(1, total)]
    return np.stack(parts + [c / np.maximum(x, 1) for c, x in zip(counts[1:], contexts)], axis=1)


def _bucket(contexts: list[np.ndarray]) -> np.ndarray:
    """The mixture a token uses: by the longest context seen at all, and its frequency."""
    out = np.zeros(len(contexts[0]) if contexts else 0, dtype=np.int64)
    for n, seen in enumerate(contexts):
        level = np.minimum(np.log2(np.maximum(seen, 1)).astype(np.int64), FREQUENCY_BUCKETS - 1)
        out = np.where(seen > 0, 1 + n * FREQUENCY_BUCKETS + level, out)
    return out


def _held_out_grid(order: int, totals: dict):
    def summarise(packs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """Held-out tokens of a pack, summed up by mixture and rounded estimates."""
        names = ["bucket", *[f"p{n}" for n in range(1, order + 1)]]
        pack = Pack(next(packs.itertuples(index=False)), order)
        counts = [fitted for fitted, _ in _looked_up(pack, answers)]
        held = np.repeat(pack.folds == 1, pack.lengths)
        contexts = [c[held] for c in _contexts(pack, counts, totals["fitted_texts"])]
        counts = [c[held] for c in counts]
        estimates = _estimates(counts, contexts, totals["fitted_tokens"], totals["vocabulary"])[:, 1:]
        logs = np.log10(np.maximum(estimates, 10**_FLOOR))
        grid = pd.DataFrame(np.rint(logs * _GRID).astype(np.int64), columns=names[1:])
        release_memory()
        return grid.assign(bucket=_bucket(contexts)).groupby(names).size().reset_index(name="n")

    return summarise


def learn_mixtures(grid: pd.DataFrame, order: int, vocabulary: int, steps: int = 60) -> np.ndarray:
    """Mixture weights for every bucket, by expectation maximisation; one row per bucket, uniform estimate first."""
    buckets = 1 + max(1, order - 1) * FREQUENCY_BUCKETS
    mixtures = np.zeros((buckets, order + 1))
    for bucket in range(buckets):
        usable = 2 if bucket == 0 else 3 + (bucket - 1) // FREQUENCY_BUCKETS
        own = grid[grid["bucket"] == bucket]
        logs = own[[f"p{n}" for n in range(1, order + 1)]].to_numpy(float) / _GRID
        estimates = np.where(logs <= _FLOOR, 0, 10.0**logs)
        estimates = np.concatenate([np.full((len(own), 1), 1 / (vocabulary + 1)), estimates], axis=1)[:, :usable]
        counts = own["n"].to_numpy(float)
        weights = np.full(usable, 1 / usable)
        for _ in range(steps):
            shares = estimates * weights
            shares *= (counts / shares.sum(axis=1))[:, None]
            weights = (shares.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * usable)  # no estimate is ever ruled out
        mixtures[bucket, :usable] = weights
    return mixtures


def _score(order: int, totals: dict, mixtures: np.ndarray):
    def score(packs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(packs.itertuples(index=False))
        pack = Pack(row, order)
        counts = [fitted + held for fitted, held in _looked_up(pack, answers)]
        contexts = _contexts(pack, counts, totals["texts"])
        mixed = (_estimates(counts, contexts, totals["tokens"], totals["vocabulary"]) * mixtures[_bucket(contexts)]).sum(axis=1)
        base = np.log10((counts[0] + 1) / (totals["tokens"] + totals["vocabulary"] + 1))
        release_memory()
        return pd.DataFrame(
            {
                "doc_id": pd.Series(list(row.doc_ids), dtype=object),
                "n_tokens": pack.lengths,
                "n_known": pack.per_text((counts[0] > 0).astype(np.int64)),
                "base_score": pack.per_text(base),
                "score": pack.per_text(np.log10(mixed)),
            }
        )

    return score


def score_texts(docs: DataFrame, fold: Column, order: int = ORDER, pack_words: int = PACK_WORDS) -> DataFrame:
    """Score every text of ``docs(doc_id, text)`` with a model learned from some of them.

    ``fold`` is 0 for texts that give the estimates, 1 for training texts whose counts teach the mixture weights, and null
    for texts that are only scored; final estimates use both kinds of training texts. Returns for every row ``doc_id``,
    ``train_tokens``, ``n_tokens`` (words and one end mark), ``n_known`` (those seen in training), ``base_score`` (log10
    probability by single words with one added to each count) and ``score`` (by the mixture). Null text is
    empty and has only its end mark. Without any training text all words are equally unlikely.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    ship_package(docs.sparkSession)
    hashed = F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes")
    read = docs.select("doc_id", F.coalesce(fold, F.lit(2)).cast("int").alias("fold"), hashed)
    key = docs.schema["doc_id"].dataType.simpleString()
    columns = "folds binary, sizes binary, words binary, tokens binary"
    packed = read.mapInArrow(_pack_documents(pack_words), f"pack bigint, doc_ids array<{key}>, {columns}")
    packs = stored(packed, "packed-words")
    sizes = _fold_sizes(packs)
    (fitted_texts, fitted_tokens), (held_texts, held_tokens), (_, other_tokens) = sizes
    ranges = 1 + (fitted_tokens + held_tokens + other_tokens) // RANGE_KEYS
    counts = packs.mapInPandas(_count_packs(order, ranges), "n int, range int, pack bigint, keys binary, fitted binary, held binary")
    summed = counts.groupBy("n", "range").applyInPandas(
        _sum_range, "n int, range int, pack bigint, fitted binary, held binary, distinct bigint"
    )
    answers = stored(summed, "ngram-counts")
    totals = {
        "vocabulary": answers.where("n = 1").agg(F.sum("distinct")).first()[0] or 0,
        "fitted_texts": fitted_texts,
        "fitted_tokens": fitted_tokens,
        "texts": fitted_texts + held_texts,
        "tokens": fitted_tokens + held_tokens,
    }
    replies = answers.select("pack", "n", "range", "fitted", "held").groupBy("pack")
    cells = [f"p{n}" for n in range(1, order + 1)]
    grid = packs.groupBy("pack").cogroup(replies).applyInPandas(
        _held_out_grid(order, totals), f"bucket bigint, {', '.join(f'{c} bigint' for c in cells)}, n bigint"
    )
    held = grid.groupBy("bucket", *cells).agg(F.sum("n").alias("n")).toPandas()  # at most buckets x grid cells
    mixtures = learn_mixtures(held, order, totals["vocabulary"])
    scored = packs.groupBy("pack").cogroup(replies).applyInPandas(
        _score(order, totals, mixtures), f"doc_id {key}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    train = F.lit(totals["tokens"]).cast("bigint").alias("train_tokens")
    return scored.select("doc_id", train, "n_tokens", "n_known", "base_score", "score")


def _fold_sizes(packs: DataFrame) -> list[tuple[int, int]]:
    """Texts and tokens (with end marks) of folds 0, 1 and 2."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                folds, sizes = _expand(row.folds), _expand(row.sizes).astype(np.int64)
                own = pd.DataFrame({"fold": folds.astype(np.int64), "texts": 1, "tokens": sizes + 1})
                yield own.groupby("fold", as_index=False).sum()

    sums = packs.select("folds", "sizes").mapInPandas(count, "fold bigint, texts bigint, tokens bigint")
    found = {f: (int(n), int(t)) for f, n, t in sums.groupBy("fold").agg(F.sum("texts"), F.sum("tokens")).collect()}
    return [found.get(f, (0, 0)) for f in (0, 1, 2)]


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in seven is held out for evaluation, one more teaches the mixture weights."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 7
    fold = F.when(remainder == 2, None).when(remainder == 3, 1).otherwise(0)
    scores = score_texts(table(spark, data_dir, "documents"), fold)
    return scores.select("doc_id", (remainder == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
