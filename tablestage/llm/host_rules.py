"""Quality rules judged for whole hosts.

Every document is measured and tested against simple rules. A rule's failures are counted for each host, and the host's
failure rate is drawn towards that of all hosts by a beta prior fitted to the hosts themselves, so a host with few
documents is judged mostly by what is usual among hosts. A host that breaks any rule too often is refused with all its documents.

All of it is column expressions, aggregations and joins.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.llm.joins import join_by_weight
from tablestage.llm.text import WORD_BREAKS, let, stored, table, text_or_empty

#: Characters that separate words.
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window; windows found twice count as repeated.
WINDOW = 8
#: A host is refused when more of its documents than this are expected to break one rule.
MAX_RATE = 0.5

#: What makes a document fail, by rule, as SQL over its measures.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "n_words > 0 and word_chars not between 2 * n_words and 15 * n_words",
}
#: A document that fails one of these is refused whatever its host.
OWN_RULES = ("few_words", "repeated_words")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(hashes: Column, window: int = WINDOW) -> Column:
    """How many words stand in windows that occur twice or more, given the hashes of a text's words in order.

    A window's hash is built from two halves, so ``window`` must be a power of two. Equal windows lie side by side once
    they are sorted; the words they cover are counted from their places, each word once.
    """

    def doubled(parts: Column, width: int) -> Column:
        """Hashes of runs of twice ``width`` words from those of ``width`` words."""
        first = lambda p: F.slice(p, 1, F.greatest(F.size(p) - width, F.lit(0)))
        return let(parts, lambda p: F.transform(first(p), lambda own, i: F.xxhash64(own, F.get(p, i + width))))

    windows, width = hashes, 1
    while width < window:
        windows, width = doubled(windows, width), 2 * width

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))

        def twice(sorted_windows: Column) -> Column:
            like = lambda w, i: F.coalesce(F.get(sorted_windows, i)["hash"] == w["hash"], F.lit(False))
            return F.filter(sorted_windows, lambda w, i: like(w, i - 1) | like(w, i + 1))

        places = F.array_sort(F.transform(let(placed, twice), lambda w: w["place"]))
        gaps = lambda p: F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(window)), F.lit(window)))
        total = F.aggregate(let(places, gaps), F.lit(0), lambda total, gap: total + gap)
        # Most texts repeat nothing, and finding that out needs no sorting.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total)

    return let(windows, covered)


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the measures of every text; a null text is empty. Other columns are left out."""
    text = text_or_empty(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, WHITE_SPACE)) > 0)
    words = F.filter(F.split(text, WORD_BREAKS), lambda word: word != "")
    count = lambda value, name: value.cast("bigint").alias(name)
    found = docs.select(
        "doc_id",
        F.col(host).alias("host"),
        let(words, lambda w: F.struct(count(F.size(w), "n_words"), count(repeated_words(F.transform(w, lambda x: F.xxhash64(x))), "n_repeat_words"))).alias("w"),
        let(lines, lambda x: F.struct(count(F.size(x), "n_lines"), count(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"))).alias("l"),
        count(F.length(_without(text, WHITE_SPACE)), "word_chars"),
        count(F.length(text) - F.length(_without(text, SYMBOLS)), "n_symbols"),
    )
    return found.select("doc_id", "host", "w.*", "l.*", "word_chars", "n_symbols")


def host_rates(documents: DataFrame) -> DataFrame:
    """``(host, n_documents, rates)``: the expected failure rate of each host by rule.

    The prior's mean is the rate of all documents; its weight follows from how much more the hosts differ than chance
    would have it (moments of the beta-binomial distribution). Hosts that differ by chance alone all get the common rate.
    """
    fails = [F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    hosts = documents.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("n"), *fails)
    n = F.col("n").cast("double")
    common = [F.struct((F.sum(r) / F.sum(n)).alias("mean"), F.sum(F.col(r) * F.col(r) / n).alias("squares"), F.sum(r).alias("fails")).alias(f"_{r}") for r in RULES]
    # One row, whatever the number of hosts.
    prior = hosts.agg(F.sum(n).alias("_total"), F.sum(n * n).alias("_n2"), F.count(F.lit(1)).alias("_hosts"), *common)

    def rate(rule: str) -> Column:
        mean, other = F.col(f"_{rule}.mean"), F.col("_hosts") - 1
        spread = (F.col(f"_{rule}.squares") - F.col(f"_{rule}.fails") * mean) / (mean * (1 - mean))
        alike = F.try_divide(spread - other, F.col("_total") - F.col("_n2") / F.col("_total") - other)
        alike = F.least(F.greatest(F.coalesce(alike, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
        # (fails + weight * mean) / (n + weight) with weight = 1 / alike - 1, written so that alike may be 0.
        shrunk = (F.col(rule) * alike + (1 - alike) * mean) / (n * alike + 1 - alike)
        return F.when((mean > 0) & (mean < 1), shrunk).otherwise(mean).alias(rule)

    return hosts.join(F.broadcast(prior)).select("host", F.col("n").alias("n_documents"), F.struct(*[rate(r) for r in RULES]).alias("rates"))


def judged(docs: DataFrame, host: str = "source", max_rate: float = MAX_RATE) -> DataFrame:
    """One row for every row of ``docs``: its measures, the rules it fails, its host's rates and both verdicts.

    ``failed`` lists the document's own failures; ``host_refused`` tells whether its host breaks a rule in more than
    ``max_rate`` of its documents; ``kept`` is true if neither its own rules nor its host speak against it. A document
    without a host is judged alone. Repeated rows count each time; an empty table gives no rows.
    """
    documents = stored(measured(docs, host), "measured-documents")
    hosts = stored(host_rates(documents), "host-rates")
    failed = F.filter(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()]), lambda name: name.isNotNull())
    refused = reduce(or_, [F.col(f"rates.{r}") > max_rate for r in RULES])
    joined = join_by_weight(documents, hosts, ["host"], "n_documents")
    own = reduce(or_, [F.expr(RULES[r]) for r in OWN_RULES])
    found = joined.withColumn("failed", failed).withColumn("own_failed", own).withColumn("host_refused", F.coalesce(refused, F.lit(False)))
    return found.withColumn("kept", ~F.col("own_failed") & ~F.col("host_refused"))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, judged with its source as host."""
    found = judged(table(spark, data_dir, "documents"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*columns, F.col("own_failed").alias("base_failed"), "kept", "failed", "host_refused")
