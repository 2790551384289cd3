"""Removing passages that recur across documents, by content-defined anchors among their lines.

Lines are wrapped at punctuation, since web text often holds a whole paragraph in one line. Of every three successive
pairs of wrapped lines at least the one with the smallest hash is an anchor, and so is every long line by itself. Anchors
thus depend only on the text around them: a passage moved into another document, also into the middle of a line, has the
same ones there. They are counted across all documents by hash. Every later occurrence of an anchor is extended line by
line as far as the text equals that around the first one (by ``doc_id``, then place), and joined with its neighbours that
match the same earlier document in the same place. A stretch of enough words is compared with that place byte by
byte and then removed; the first occurrence stays. Short phrases stay, also where several of them stand side by side.

Everything is done with column expressions, joins and aggregations. Lines travel as hashes; text is shuffled only for
documents that have or hold a repeated stretch, as far as a Bloom filter of bounded size can tell.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestage.llm.joins import join_by_weight
from tablestage.llm.membership import split_by_filter
from tablestage.llm.text import let, stored, table, text_or_empty

#: Behind a line break, or behind the space after a punctuation mark.
WRAP = r"(?<=[\n ])(?<=\n|[.!?,;:] )"

#: Lines compared on each side of an anchor; in a repeated passage the next anchor is never farther.
REACH = 3

#: Pairs of lines with so many words are always anchors: a passage may have few lines.
LONG_PAIR = 20

#: Shorter repeated runs are stock phrases and stay.
MIN_WORDS = 30


def chunks(text: Column) -> Column:
    """The wrapped lines of a text in order, as structs ``(text, words)``; joined, they give the text again."""
    return F.transform(F.split(text_or_empty(text), WRAP), lambda p: F.struct(p.alias("text"), _words(p).alias("words")))


def _words(text: Column) -> Column:
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    return spaces + F.when(F.endswith(text, F.lit(" ")), 0).otherwise(1)


def line_codes(text: Column) -> Column:
    """A number for every wrapped line: its hash and, in the last byte, how many words it has (255 for more)."""
    code = lambda line: F.call_function("shiftleft", F.xxhash64(line), F.lit(8)) + F.least(_words(line), F.lit(255))
    return F.transform(F.split(text_or_empty(text), WRAP), code)


def _size(code: Column) -> Column:
    return code.bitwiseAND(F.lit(255))


def _pairs(lines: Column) -> Column:
    return F.transform(lines, lambda own, i: F.xxhash64(F.get(lines, i - 1), own))


def _anchor_places(lines: Column, pairs: Column) -> Column:
    """The lines that are an anchor together with the line before them."""

    def chosen(own: Column, i: Column) -> Column:
        least = lambda *steps: reduce(and_, [F.coalesce(own <= F.get(pairs, i + step), F.lit(True)) for step in steps])
        long = _size(F.get(lines, i - 1)) + _size(F.get(lines, i)) >= LONG_PAIR
        return (i > 0) & (long | least(-1, -2) | least(-1, 1) | least(1, 2))

    marked = F.transform(pairs, lambda own, i: F.when(chosen(own, i), i))
    return F.filter(marked, lambda i: i.isNotNull())


def _long_lines(lines: Column, min_words: int) -> Column:
    return F.filter(F.transform(lines, lambda code, i: F.when(_size(code) >= min_words, i)), lambda i: i.isNotNull())


def anchor_hashes(lines: Column, min_words: int) -> Column:
    """The hashes of a document's anchors, from its line codes."""
    two = let(_pairs(lines), lambda p: F.transform(_anchor_places(lines, p), lambda i: F.get(p, i)))
    return F.concat(two, F.transform(_long_lines(lines, min_words), lambda i: F.get(lines, i)))


def anchors(lines: Column, min_words: int) -> Column:
    """A document's anchors with their first and last line, their words and the codes of the lines around them."""

    def anchor(own: Column, i: Column, size: int) -> Column:
        first = i - (size - 1)
        words = _size(F.get(lines, i)) + (_size(F.get(lines, first)) if size == 2 else 0)
        before = [F.get(lines, first - step).alias(f"before{step}") for step in range(1, REACH + 1)]
        after = [F.get(lines, i + step).alias(f"after{step}") for step in range(1, REACH + 1)]
        return F.struct(own.alias("hash"), first.alias("first"), i.alias("last"), words.alias("words"), *before, *after)

    two = let(_pairs(lines), lambda p: F.transform(_anchor_places(lines, p), lambda i: anchor(F.get(p, i), i, 2)))
    return F.concat(two, F.transform(_long_lines(lines, min_words), lambda i: anchor(F.get(lines, i), i, 1)))


def _extension(side: str) -> tuple[Column, Column]:
    """How many lines beside an anchor equal those beside its first occurrence, and how many words they have."""
    lines, words = F.lit(0), F.lit(0)
    for step in range(REACH, 0, -1):
        same = F.col(f"{side}{step}") == F.col(f"origin.{side}{step}")
        lines, words = F.when(same, lines + 1).otherwise(0), F.when(same, words + _size(F.col(f"{side}{step}"))).otherwise(0)
    return lines, words


def matching_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """``(key, first, last, from_key, from_first)``: lines whose hashes equal those of one earlier place, in the longest stretches.

    Stretches that certainly have fewer than ``min_words`` words are left out.
    """
    lines = stored(docs.select("key", "place", line_codes(F.col("text")).alias("lines")), "line-codes")
    hashes = lines.select(F.explode(anchor_hashes(F.col("lines"), min_words)).alias("hash"))
    recurring = stored(hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "recurring-anchors")
    _, possible = split_by_filter(lines.select("key", "place", F.explode(anchors(F.col("lines"), min_words)).alias("a")).select("key", "place", "a.*"), "hash", recurring)
    possible = stored(possible, "possible-anchors")
    sides = [f"{side}{step}" for side in ("before", "after") for step in range(1, REACH + 1)]
    firsts = possible.groupBy("hash").agg(F.min(F.struct("place", "key", "first", "last", *sides)).alias("origin"), F.count(F.lit(1)).alias("n"))
    # A passage that very many documents have is one hash, so the hash alone must not decide where its rows go.
    later = join_by_weight(possible, stored(firsts, "first-anchors"), ["hash"], "n").where(F.struct("place", "key", "first") != F.struct("origin.place", "origin.key", "origin.first"))
    (up, words_up), (down, words_down) = _extension("before"), _extension("after")
    begin = F.col("first") - up
    # In a text that repeats itself without a break, the first occurrence stays whole.
    begin = F.when(F.col("key") == F.col("origin.key"), F.greatest(begin, F.col("origin.last") + 1)).otherwise(begin)
    spans = later.select(
        "key", begin.alias("begin"), (F.col("last") + down).alias("end"), F.col("origin.key").alias("from_key"),
        (F.col("first") - F.col("origin.first")).alias("shift"), (F.col("words") + words_up + words_down).alias("n"),
    ).where("begin <= end")
    same_place = Window.partitionBy("key", "from_key", "shift").orderBy("begin", "end")
    reached = F.max("end").over(same_place.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.select("*", F.coalesce(F.col("begin") > reached + 1, F.lit(True)).cast("int").alias("opens"))
    stretches = opened.withColumn("stretch", F.sum("opens").over(same_place)).groupBy("key", "from_key", "shift", "stretch")
    found = stretches.agg(F.min("begin").alias("first"), F.max("end").alias("last"), F.sum("n").alias("n")).where(F.col("n") >= min_words)
    return found.select("key", "first", "last", "from_key", (F.col("first") - F.col("shift")).alias("from_first"))


def _stretch(lines: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.transform(F.slice(lines, first + 1, size), lambda c: c["text"]), "")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(key, runs)``: for each document the first and last wrapped line of stretches, and the earlier text each must equal.

    ``docs`` has ``key`` (names a document), ``place`` (orders the documents) and ``text``.
    """
    place = ["from_key", "from_first", "size"]
    stretches = stored(matching_stretches(docs, min_words).withColumn("size", F.col("last") - F.col("first") + 1), "matching-stretches")
    sources = stored(stretches.groupBy(*place).agg(F.count(F.lit(1)).alias("n")), "earlier-stretches")
    _, holders = split_by_filter(docs.select(F.col("key").alias("from_key"), "text"), "from_key", sources.select("from_key").distinct())
    wanted = sources.groupBy("from_key").agg(F.collect_list(F.struct("from_first", "size", "n")).alias("wanted"))
    cut = lambda lines: F.transform("wanted", lambda w: F.struct(w["from_first"].alias("from_first"), w["size"].alias("size"), w["n"].alias("n"), _stretch(lines, w["from_first"], w["size"]).alias("earlier")))
    # Rows equal in doc_id and text share a key, so one of them is enough.
    texts = holders.join(wanted, "from_key").dropDuplicates(["from_key"]).select("from_key", F.explode(let(chunks(F.col("text")), cut)).alias("s"))
    compared = join_by_weight(stretches, stored(texts.select("from_key", "s.*"), "earlier-texts"), place, "n")
    return compared.groupBy("key").agg(F.collect_list(F.struct("first", "last", "earlier")).alias("runs"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with recurring passages taken out of ``text``, and the number of removed characters in ``removed_chars``.

    All rows and other columns stay. Null text stays null. Rows without a ``doc_id`` are returned as they are and do not
    count as occurrences. Rows equal in ``doc_id`` and text are one document and keep their text alike. A
    document that consists only of repeated passages keeps its row with empty text.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "removed_chars")]
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    keyed = docs.withColumn("_key", key)
    named = keyed.where("_key is not null").select(F.col("_key").alias("key"), F.col("doc_id").alias("place"), "text")
    runs = stored(repeated_runs(named, min_words), "repeated-runs")
    clear, touched = split_by_filter(keyed, "_key", runs.select("key"))
    joined = touched.join(runs.toDF("_runs_key", "_runs"), F.col("_key") == F.col("_runs_key"), "left")

    def without_runs(lines: Column) -> Column:
        size = lambda r: r["last"] - r["first"] + 1
        n_words = lambda r: F.aggregate(F.slice(lines, r["first"] + 1, size(r)), F.lit(0), lambda total, c: total + c["words"])
        equal = F.filter("_runs", lambda r: (n_words(r) >= min_words) & (_stretch(lines, r["first"], size(r)) == r["earlier"]))
        inside = lambda runs, pos: F.exists(runs, lambda r: (pos >= r["first"]) & (pos <= r["last"]))
        return let(equal, lambda runs: F.array_join(F.transform(F.filter(lines, lambda _, pos: ~inside(runs, pos)), lambda c: c["text"]), ""))

    shorter = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(let(chunks(F.col("text")), without_runs))
    gone = (F.length("text") - F.length(shorter)).cast("bigint")
    changed = joined.select(*rest, shorter.alias("text"), F.coalesce(gone, F.lit(0)).alias("removed_chars"))
    return clear.select(*rest, "text", F.lit(0).cast("bigint").alias("removed_chars")).union(changed)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document (or an earlier place in it) already has."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", F.length("text").cast("bigint").alias("n_chars"), "removed_chars")
