"""Chat training text from every participant's point of view.

A dialogue of several speakers is rendered once for each of them: that speaker's turns become the assistant's, all
other turns are named users' turns, and only the assistant's words carry loss. Long dialogues are cut into rows of a
bounded number of turns, whose texts in ``part`` order make up the whole rendering, so no conversation, however long, has
to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.llm.text import table, text_or_empty
from tablestage.operators.ranking import row_number_within

START, END = "<|im_start|>", "<|im_end|>\n"

#: Turns rendered into one row.
TURNS_PER_ROW = 256


def _said(text: Column) -> Column:
    """A text in which turn marks are broken up, so that it cannot begin or end a turn."""
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "< |")


def _header(own: Column, system: Column) -> Column:
    name = F.concat(F.lit("user name="), F.col("speaker"))
    return F.concat(F.lit(START), F.when(system, "system").when(own, "assistant").otherwise(name), F.lit("\n"))


def perspective_views(
    turns: DataFrame, speaker: str = "role", system: Sequence[str] = ("system",), turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """``(conv_id, assistant, part, n_turns, text, loss)`` from ``turns(conv_id, turn, <speaker>, text)``.

    One rendering for every distinct speaker of a conversation who is not a ``system`` speaker. ``loss`` lists the spans
    ``(start, length)``, in code points of ``text``, that the model should learn: the assistant's words with
    their end mark. Turns are ordered by ``turn``, nulls last; turns that tie are ordered by speaker and text, and repeated
    rows are repeated turns. A null speaker is called ``unknown``, null text is empty, and rows with a null ``conv_id``
    form one conversation. Turn marks inside a text or a name are broken up by a space, and a name is one line. A conversation with system turns only has no participant and gives no row.
    """
    named = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_key"),
        "conv_id",
        "turn",
        F.translate(_said(F.coalesce(F.col(speaker), F.lit("unknown"))), "\r\n", "  ").alias("speaker"),
        _said(text_or_empty(F.col("text"))).alias("said"),
    )
    order = [F.col("turn").asc_nulls_last(), F.col("speaker"), F.col("said")]
    placed = row_number_within(named, ["conv_key"], order, "place")
    is_system = F.col("speaker").isin(list(system))
    speakers = named.where(~is_system).select("conv_key", F.col("speaker").alias("assistant")).distinct()
    own = F.col("speaker") == F.col("assistant")
    seen = placed.join(speakers, "conv_key").select(
        "conv_key",
        "conv_id",
        "assistant",
        F.floor((F.col("place") - 1) / turns_per_row).cast("int").alias("part"),
        F.struct(
            "place",
            _header(own, is_system).alias("head"),
            F.concat("said", F.lit(END)).alias("body"),
            own.alias("own"),
        ).alias("turn"),
    )
    rows = seen.groupBy("conv_key", "conv_id", "assistant", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def extend(state: Column, turn: Column) -> Column:
        start = state["length"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span = F.when(turn["own"], F.array(F.struct(start.alias("start"), length.alias("length"))))
        return F.struct((start + length).alias("length"), F.concat(state["loss"], F.coalesce(span, _no_spans())).alias("loss"))

    empty = F.struct(F.lit(0).alias("length"), _no_spans().alias("loss"))
    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["body"]))
    return rows.select(
        "conv_id",
        "assistant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(pieces, "").alias("text"),
        F.aggregate("turns", empty, extend)["loss"].alias("loss"),
    )


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,length:int>>")


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return perspective_views(table(spark, data_dir, "conversations"))
