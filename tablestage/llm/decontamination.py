"""Finding passages of benchmark items in documents.

Every run of words as long as an item is fingerprinted by SimHash over its five-word shingles, with prefix sums, so one
more window costs the same whatever its length. Fingerprints are looked up among the items' in four blocks of
16 bits: two that differ in at most ``radius`` bits must agree in one block up to a quarter of that, and a table marks all
such values, so none within the radius is missed. What is left is compared by the exact similarity of weighted shingles, in
which phrases that many items share count less. An item too long for one window is looked up by its pieces, each of which says
where the whole item would begin; it is then compared as a whole, like any other.

Items are few beside the documents. They are taken in blocks of bounded size, each of which is sent to all workers;
documents are read where they lie and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tablestage.llm.text import flat, let, small_batches, stored, table, text_or_empty
from tablestage.operators.shipping import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts with a shingle similarity of 0.8 differ in about 10 of 64 bits, and rarely in more than this.
RADIUS = 14
#: Items of nearly the same length share their windows: lengths are rounded to steps of this ratio.
LENGTH_STEP = 1.12
#: Longer items are looked up by pieces of this length.
PIECE_WORDS = 8192
#: A piece tells where a long item begins to within about so many words.
ALIGN_WORDS = 512
#: Words of benchmark items sent to the workers at once.
BLOCK_WORDS = 5_000_000

#: Windows fingerprinted at once.
_SLICE = 16384
_MIX = np.uint64(0x9FB21C651E98DF25)
_FIELDS = np.uint64(0x0001000100010001)


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words, whatever their case and the punctuation between them."""
    return let(
        F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)),
        lambda found: F.transform(found, lambda w: F.xxhash64(w)),
    )


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = (out ^ words[i : i + count]) * _MIX
        out ^= out >> np.uint64(31)
    return out


def item_shingles(words: np.ndarray) -> np.ndarray:
    """The shingles of an item; one that is shorter than a shingle is one as a whole."""
    return shingles(words, min(SHINGLE_WORDS, max(1, len(words))))


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of set bits: row j holds those of bits j, j + 16, j + 32 and j + 48 in four 16-bit fields."""
    sums = np.zeros((16, len(hashes) + 1), dtype=np.uint64)
    for j in range(16):
        np.cumsum((hashes >> np.uint64(j)) & _FIELDS, out=sums[j, 1:])
    return sums


def window_marks(sums: np.ndarray, width: int) -> np.ndarray:
    """The SimHash of every run of ``width`` shingles, from their ``bit_sums``."""
    marks = np.zeros(sums.shape[1] - width, dtype=np.uint64)
    lift = _FIELDS * np.uint64(0x7FFF - width // 2)  # carries a count above half the width into its field's top bit
    for j in range(16):
        ones = sums[j, width:] - sums[j, :-width]
        ones += lift
        marks |= ((ones >> np.uint64(15)) & _FIELDS) << np.uint64(j)
    return marks


def closest(places: np.ndarray, bits: np.ndarray, gap: int) -> np.ndarray:
    """Of each run of places no more than ``gap`` apart the index of the first that differs in the fewest bits."""
    runs = np.cumsum(np.diff(places, prepend=places[:1]) > gap)
    order = np.lexsort((places, bits, runs))
    return order[np.unique(runs[order], return_index=True)[1]]


class ItemIndex:
    """The items of one block, by window length, with the values near each fingerprint block marked in tables."""

    def __init__(self, items: list[np.ndarray], shared: list[tuple[np.ndarray, np.ndarray]], similarity: float, radius: int):
        """``shared`` names each item's shingles that other items of the benchmark have, too, and how many items have them."""
        self.similarity, self.radius = similarity, radius
        near = [v for v in range(1 << 16) if v.bit_count() <= radius // 4]
        self.items = []
        lengths: dict[int, list[tuple[int, int]]] = {}
        self.weights = []
        for i, words in enumerate(items):
            values, counts = np.unique(item_shingles(words), return_counts=True)
            self.items.append((len(words), values, counts))
            weights = np.ones(len(values))
            weights[np.searchsorted(values, shared[i][0])] = 1 / shared[i][1]
            self.weights.append(weights)
            if len(words) > PIECE_WORDS:
                # The last piece begins early enough to be as long as the others.
                starts = {min(at, len(words) - PIECE_WORDS) for at in range(0, len(words), PIECE_WORDS)}
                lengths.setdefault(PIECE_WORDS, []).extend((i, at) for at in sorted(starts))
            elif len(words):
                lengths.setdefault(self._rounded(len(words)), []).append((i, 0))
        self.classes = []
        for length, members in sorted(lengths.items()):
            size = min(SHINGLE_WORDS, length)
            hashes = [shingles(items[i][at : at + PIECE_WORDS], size) for i, at in members]
            marks = np.concatenate([window_marks(bit_sums(h), len(h)) for h in hashes])
            tables = np.zeros((4, 1 << 16), dtype=bool)
            for block in range(4):
                for own in np.unique((marks >> np.uint64(16 * block)) & np.uint64(0xFFFF)):
                    tables[block, np.array(near) ^ int(own)] = True
            self.classes.append((length, size, np.array(members), marks, tables))

    @staticmethod
    def _rounded(length: int) -> int:
        if length <= 2 * SHINGLE_WORDS:
            return length
        return round(LENGTH_STEP ** round(np.log(length) / np.log(LENGTH_STEP)))

    def candidates(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, first word, item)`` of places where a window is within the radius of a fingerprint of the item.

        ``words`` holds several texts one after another, and ``offsets`` where each begins and the last one ends.
        """
        longest = max((c[0] for c in self.classes), default=0)
        for start in range(0, len(words), _SLICE):
            part = words[start : start + _SLICE + longest - 1]
            sums: dict[int, np.ndarray] = {}
            for length, size, members, marks, tables in self.classes:
                if len(part) < length:
                    continue
                if size not in sums:
                    sums[size] = bit_sums(shingles(part, size))
                own = window_marks(sums[size], length - size + 1)[:_SLICE]
                blocks = own.view(np.uint16).reshape(-1, 4)
                possible = tables[0][blocks[:, 0]]
                for block in (1, 2, 3):
                    possible |= tables[block][blocks[:, block]]
                at = np.flatnonzero(possible)
                own = own[at]
                for (item, piece), mark in zip(members, marks, strict=True):
                    bits = np.bitwise_count(own ^ mark)
                    hits = np.flatnonzero(bits <= self.radius)
                    if not len(hits):
                        continue
                    near, bits = start + at[hits], bits[hits]
                    texts = np.searchsorted(offsets, near, "right") - 1
                    whole = near + length <= offsets[texts + 1]
                    if self.items[item][0] > PIECE_WORDS:
                        whole = np.flatnonzero(whole)
                        whole = whole[closest(near[whole], bits[whole], ALIGN_WORDS)]
                    for text, first in zip(texts[whole].tolist(), near[whole].tolist(), strict=True):
                        yield text, first - int(piece), int(item)

    def short_texts(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Like ``candidates``, for texts shorter than an item's window: each is one window as a whole."""
        longest = max((c[0] for c in self.classes), default=0)
        for text in np.flatnonzero(np.diff(offsets) < longest).tolist():
            begin, end = int(offsets[text]), int(offsets[text + 1])
            own: dict[int, np.ndarray] = {}
            for length, size, members, marks, _ in self.classes:
                # Windows are up to a step longer than their items, and a text that lacks more is not similar.
                if size <= end - begin < length and end - begin >= self.similarity * length / LENGTH_STEP:
                    if size not in own:
                        hashes = shingles(words[begin:end], size)
                        own[size] = window_marks(bit_sums(hashes), len(hashes))
                    for item, _ in members[np.bitwise_count(marks ^ own[size]) <= self.radius].tolist():
                        yield text, begin, item

    def likeness(self, words: np.ndarray, item: int) -> float:
        """Weighted shingle similarity: common weight over all weight, repeats included."""
        length, values, counts = self.items[item]
        own, times = np.unique(shingles(words, min(SHINGLE_WORDS, length)), return_counts=True)
        weights = self.weights[item]
        _, a, b = np.intersect1d(own, values, assume_unique=True, return_indices=True)
        common = (np.minimum(times[a], counts[b]) * weights[b]).sum()
        whole = (counts * weights).sum()
        # A shingle that the item lacks stands for one of its own, so it weighs as much as those do on average.
        foreign = (times.sum() - times[a].sum()) * whole / counts.sum()
        return float(common / (whole + foreign + (np.maximum(times[a] - counts[b], 0) * weights[b]).sum()))

    def _aligned(self, words: np.ndarray, begin: int, end: int, start: int, item: int) -> int:
        """Where in a text a long item fits best near ``start``: its likeness falls with the distance from there."""
        length = min(self.items[item][0], end - begin)
        start, step = max(begin, min(start, end - length)), ALIGN_WORDS  # the text may lack the item's beginning or end
        found = self.likeness(words[start : start + length], item)
        while step:
            places = [p for p in (start - step, start + step) if begin <= p <= end - length]
            best, place = max(((self.likeness(words[p : p + length], item), p) for p in places), default=(0.0, start))
            if best > found:
                found, start = best, place
            else:
                step //= 2
        return start

    def passages(self, words: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """For every text the best match of each item that occurs in it."""
        best: list[dict[int, tuple[float, int, int]]] = [{} for _ in offsets[1:]]
        tried: set[tuple[int, int]] = set()
        for text, start, item in chain(self.candidates(words, offsets), self.short_texts(words, offsets)):
            begin, end = int(offsets[text]), int(offsets[text + 1])
            length = self.items[item][0]
            slack = abs(self._rounded(length) - length) + 1
            if length > PIECE_WORDS:
                start, slack = self._aligned(words, begin, end, start, item), 0
            length = min(length, end - begin)
            for first in range(max(begin, start - slack), min(end - length, start + slack) + 1):
                if (first, item) not in tried:
                    tried.add((first, item))
                    found = self.likeness(words[first : first + length], item)
                    if found >= self.similarity and found > best[text].get(item, (0.0, 0, 0))[0]:
                        best[text][item] = found, first - begin, length
        return [
            [{"item": i, "first_word": first, "n_words": length, "similarity": found} for i, (found, first, length) in sorted(own.items())]
            for own in best
        ]


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = np.unique(item_shingles(np.array(words, dtype=np.int64).view(np.uint64))).view(np.int64)
            columns = [np.full(len(found), key), found]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "shingle"])


def _with_shared(items: DataFrame) -> DataFrame:
    """``items`` with the shingles that several items of the whole benchmark have, and by how many each is shared."""
    found = items.select("key", "words").mapInArrow(_shingle_rows, "key bigint, shingle bigint")
    common = found.groupBy("shingle").agg(F.count_distinct("key").alias("sharers")).where("sharers > 1")
    shared = found.join(common, "shingle").groupBy("key").agg(F.collect_list(F.struct("shingle", "sharers")).alias("shared"))
    return items.join(shared, "key", "left").select("item_id", "words", "shared.shingle", "shared.sharers")


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[tuple[list, list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]]:
    """The ids, word hashes and shared shingles of the benchmark items, a bounded number of words at a time."""
    whole = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).distinct()
    items = stored(_with_shared(whole.withColumn("key", F.xxhash64("item_id", "words"))), "benchmark-items")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    count = 1 + total // block_words
    for block in range(count):
        rows = items.where(F.pmod(F.hash("words"), F.lit(count)) == block).toPandas()
        shared = [
            (np.asarray([] if s is None else s, dtype=np.int64).view(np.uint64), np.asarray([] if n is None else n, dtype=np.int64))
            for s, n in zip(rows["shingle"], rows["sharers"], strict=True)
        ]
        yield rows["item_id"].tolist(), [np.asarray(w, dtype=np.int64).view(np.uint64) for w in rows["words"]], shared


def with_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with the column ``passages``: for each benchmark item found in ``text``, its best match.

    A match names the item (``item_id``), its first word, its number of words and its similarity. All rows and columns of
    ``docs`` are kept; a column already named ``passages`` is replaced. Null or empty texts hold no passage, and items
    without words are in no text. Items shorter than five words match word for word only.
    """
    ship_package(docs.sparkSession)
    out = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "passages"])
    found = []
    for number, (ids, items, shared) in enumerate(_blocks(benchmark, block_words)):
        found.append(f"_passages_{number}")
        out = _search_block(out, found[-1], ids, ItemIndex(items, shared, similarity, radius), benchmark.schema["item_id"].dataType)
    return out.withColumn("passages", F.concat(*found)).drop(*found)


def _search_block(docs: DataFrame, name: str, ids: list, index: ItemIndex, id_type: T.DataType) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast((ids, index))  # bounded by the size of a block
    match = T.StructType(
        [
            T.StructField("item_id", id_type),
            T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.IntegerType()),
            T.StructField("similarity", T.DoubleType()),
        ]
    )
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(match))])
    arrow_type = to_arrow_type(schema[name].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, items = sent.value
        for batch in small_batches(batches):
            values, offsets = flat(batch.column(batch.num_columns - 1))
            values = values.view(np.uint64)
            rows = [[{**match, "item_id": names[match.pop("item")]} for match in own] for own in items.passages(values, offsets)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, arrow_type)], names=schema.names)

    return docs.withColumn("_words", word_hashes(F.col("text"))).mapInArrow(run, schema)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, unchanged."""
    return with_passages(docs, benchmark).where(F.size("passages") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and similarity of the match."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_passages(docs, table(spark, data_dir, "benchmark")).select("doc_id", F.inline("passages"))
