"""Choosing text like a target by importance resampling.

Two generative models over hashed n-grams are counted: one of all text, one of texts labelled as good. A document's
importance is the ratio of its probabilities under the two. Ratios are read as evidence: n-grams that are about as
common in the target, or too rare to tell, say nothing, and a document is weighed down by those that good text
avoids (insults, symbol noise, endless repetition), relative to the square root of its length. A line fitted on labelled
documents turns this into log odds. The sample is then drawn without replacement by Gumbel top-k: each
document's log weight gets independent Gumbel noise, and the k largest sums are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.llm.text import flat, let, small_batches, stored, table, text_or_empty, with_others_aside
from tablestage.operators.shipping import ship_package

#: Hash buckets of the n-gram models. Only those that tell against a text reach the driver.
BUCKETS = 1 << 20

#: At most so many labelled documents are used to fit the target model.
MAX_LABELLED = 200_000

#: An n-gram counts against a text if the target has it so many standard deviations less often than expected ...
DEVIATIONS = 2.5
#: ... and then by as much as its log ratio is below minus this.
MARGIN = 0.7

TOKEN = r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]+"


def ngrams(text: Column) -> Column:
    """Buckets of a text's words and symbol runs, and one more for each pair of equal neighbours, whatever the word.

    Other pairs are left out: in labelled sets of usual size nearly all are too rare to tell anything.
    """

    def hashed(found: Column) -> Column:
        repeats = F.filter(F.transform(found, lambda h, i: (i > 0) & (h == F.get(found, i - 1))), lambda same: same)
        buckets = F.transform(found, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
        return F.concat(buckets, F.transform(repeats, lambda _: F.lit(0)))

    tokens = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(TOKEN), F.lit(0))
    return let(F.transform(tokens, lambda t: F.xxhash64(t)), hashed)


def good_labels(labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """``(doc_id, good)`` for at most ``limit`` labelled documents: of good quality by every label, and never toxic."""
    good = F.min(F.coalesce(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int"), F.lit(0)))
    return labels.dropna(subset=["doc_id"]).groupBy("doc_id").agg(good.alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def ratio_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """For each bucket the evidence of one n-gram: its log probability ratio, good text to all text, where it is clearly low."""
    marked = docs.join(F.broadcast(labels), "doc_id", "left")  # bounded by MAX_LABELLED
    seen = marked.select(F.coalesce("good", F.lit(0)).alias("good"), F.explode(ngrams(F.col("text"))).alias("bucket"))
    counted = seen.groupBy("bucket").agg(F.count(F.lit(1)).alias("all"), F.sum("good").alias("target"))
    counts = stored(counted, "ngram-counts")
    everything, target = counts.agg(F.sum("all"), F.sum("target")).first()
    share = (target or 0) / max(1, everything or 0)
    expected = F.col("all") * share
    low = expected - F.col("target") > DEVIATIONS * F.sqrt(expected)
    ratio = F.log((F.col("target") + 0.5) / (expected + 0.5)) + MARGIN
    telling = counts.where(low & (ratio < 0)).select("bucket", ratio.alias("ratio")).toPandas()  # BUCKETS rows at most
    evidence = np.zeros(BUCKETS, dtype=np.float32)
    evidence[telling["bucket"]] = telling["ratio"]
    return evidence


def with_evidence(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with the column ``evidence``: 0 for text like the target, the lower the less like it."""
    ship_package(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(ratios)
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "evidence"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            grams, offsets = flat(batch.column(batch.num_columns - 1))
            sums = np.concatenate([[0.0], np.cumsum(weights.value[grams], dtype=np.float64)])
            evidence = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(np.maximum(np.diff(offsets), 1))
            columns = [*batch.columns[:-1], pa.array(evidence)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "evidence"])

    schema = T.StructType([*kept.schema.fields, T.StructField("evidence", T.DoubleType())])
    return kept.withColumn("_ngrams", ngrams(F.col("text"))).mapInArrow(run, schema)


def fit_log_odds(evidence: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the log odds of being good, by Newton steps on a lightly damped logistic loss."""
    if not good.any() or good.all():
        return (1.0 if good.any() or not len(good) else -1.0), 0.0
    scale = max(1e-9, float(np.abs(evidence).mean()))
    x, beta = np.stack([np.ones(len(evidence)), evidence / scale], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (good - p) - 1e-3 * beta
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), gradient)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1] / scale)


def gumbel_cut(weighted: DataFrame, k: int, key: str = "draw") -> float:
    """The k-th largest value of ``key``, by narrowing histograms of a few thousand bins."""
    low, high, above = *weighted.agg(F.min(key), F.max(key)).first(), 0
    if low is None or k <= 0:
        return float("inf")
    while high > low:
        width = (high - low) / 4096
        slot = F.least(F.floor((F.col(key) - low) / width), F.lit(4095))
        rows = weighted.where(F.col(key).between(low, high)).groupBy(slot.alias("slot")).agg(
            F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")
        )
        for _, n, low, high in sorted(rows.collect(), reverse=True):
            if above + n >= k:
                break
            above += n
        if above + n == k:
            return low
    return low


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, max_labelled: int = MAX_LABELLED, seed: int = 0) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns and ``log_weight``, the log odds of being good text.

    ``k`` rows are drawn; by default as many as are more likely good than not. Rows that tie exactly at the cut
    (repeated ``doc_id`` and text) are kept together. Null text is empty text, which gives no evidence against it.
    Without usable labels every row has the same weight. A column ``log_weight`` of ``docs`` is replaced.
    """
    return with_others_aside(docs, lambda d: _resampled(d, labels, k, max_labelled, seed), "log_weight")


def _resampled(docs: DataFrame, labels: DataFrame, k: int | None, max_labelled: int, seed: int) -> DataFrame:
    known = stored(good_labels(labels, max_labelled), "labelled")
    ratios = ratio_model(docs.select("doc_id", "text"), known)
    scored = stored(with_evidence(docs, ratios), "evidence")
    seen = scored.select("doc_id", "evidence").join(F.broadcast(known), "doc_id").select("evidence", "good").toPandas()
    base, slope = fit_log_odds(seen["evidence"].to_numpy(float), seen["good"].to_numpy(float))
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighted = scored.withColumn("log_weight", F.lit(base) + F.lit(slope) * F.col("evidence"))
    drawn = weighted.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    wanted = weighted.where("log_weight > 0").count() if k is None else k
    return drawn.where(F.col("draw") >= gumbel_cut(drawn, wanted))


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen by importance resampling towards the texts labelled good, with their log weights."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return resample(docs, table(spark, data_dir, "labels")).select("doc_id", "log_weight")
