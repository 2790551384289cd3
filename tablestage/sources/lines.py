"""Raw delimited files delivered as one row per physical line.

A raw file may be delivered several times under the same path. Every job
that reads file contents works on the *current* delivery of each path: the
one with the latest arrival time, ties going to the larger delivery id.
Cells are split with Spark's regular expressions on the executors, so a
single large file never has to fit in one Python process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries of the example shop project whose files carry a header line.
HEADER_ENTRIES = ("till_exports", "price_lists", "store_register")

# A Unicode noncharacter, which texts for exchange never hold.
_CELL_MARK = "\ufdd0"


def delivery_winners(lines: DataFrame, path: tuple[str, ...] = ("file_path",)) -> DataFrame:
    """One row per file path: the current delivery's ``file_id`` and ``arrived_at``.

    Deliveries are first reduced to one row each (map-side partial
    aggregation), so the shuffle carries one row per delivery, not per line.
    """
    deliveries = lines.groupBy(*path, "file_id").agg(F.max("arrived_at").alias("arrived_at"))
    best = F.max(F.struct("arrived_at", "file_id")).alias("best")
    return deliveries.groupBy(*path).agg(best).select(
        *path, F.col("best.file_id").alias("file_id"), F.col("best.arrived_at").alias("arrived_at")
    )


def current_files(lines: DataFrame) -> DataFrame:
    """The current delivery of each path of each entry, with its first ``line``, which is null if blank or missing.

    One small row per file, so a load of many entries can keep it and then read each entry's lines alone.
    """
    path = ("entry_name", "file_path")
    first = lines.where((F.col("line_no") == 1) & ~is_blank("line")).select(*path, "file_id", "line")
    # Lines of a delivery without an id are never current.
    return delivery_winners(lines, path).where(F.col("file_id").isNotNull()).join(first, [*path, "file_id"], "left")


def current_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Lines of the current delivery of each file path, which ``files`` lists if known; earlier deliveries are dropped."""
    winners = (delivery_winners(lines) if files is None else files).select("file_id")
    return lines.join(winners, "file_id", "left_semi")


def is_blank(line: Column | str) -> Column:
    """True for a line that is empty after trimming white space."""
    return ~(F.col(line) if isinstance(line, str) else line).rlike(r"\S")


def split_cells(line: Column | str, sep: str, quote: str = '"') -> Column:
    """Split a delimited line into raw cells, keeping quoted separators inside their cell.

    Quotes cut a line into pieces that are by turns outside and inside quotes. Separators outside
    become a mark, and the line is then split on that mark, in time proportional to its length.
    """
    c = F.col(line) if isinstance(line, str) else line
    pieces = F.split(c, _literal(quote), -1)
    marked = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(sep), F.lit(_CELL_MARK))).otherwise(p))
    return F.split(F.array_join(marked, quote), _CELL_MARK, -1)


def _literal(text: str) -> str:
    """A regular expression that matches ``text`` itself."""
    return "\\Q" + text + "\\E"


def is_quoted(cell: Column, quote: str = '"') -> Column:
    return (F.length(cell) >= 2) & cell.startswith(quote) & cell.endswith(quote)


def cell_value(cell: Column, null_tokens: tuple[str, ...] = (), quote: str = '"') -> Column:
    """The value of one raw cell.

    A cell wrapped in quotes is unwrapped, with a doubled quote inside
    standing for one quote. An empty unquoted cell, and an unquoted cell equal
    to one of ``null_tokens``, is null.
    """
    unquoted = F.replace(F.substring(cell, 2, F.length(cell) - 2), F.lit(quote * 2), F.lit(quote))
    out = F.when(is_quoted(cell, quote), unquoted).when(cell == "", F.lit(None))
    for tok in null_tokens:
        out = out.when(cell == tok, F.lit(None))
    return out.otherwise(cell)


def cell_values(line: Column | str, sep: str, null_tokens: tuple[str, ...] = (), quote: str = '"') -> Column:
    """Split a line and turn every raw cell into its value (see ``cell_value``); a line without quotes needs less work."""
    text = F.col(line) if isinstance(line, str) else line
    plain = F.transform(F.split(text, _literal(sep), -1), lambda c: F.when(~c.isin("", *null_tokens), c))
    quoted = F.transform(split_cells(text, sep, quote), lambda c: cell_value(c, null_tokens, quote))
    return F.when(text.contains(quote), quoted).otherwise(plain)


def data_lines(lines: DataFrame, entry: str, header: bool, latest_only: bool = True) -> DataFrame:
    """Data lines of one entry: current deliveries only, header line and blank lines removed."""
    df = lines.where(F.col("entry_name") == entry)
    if latest_only:
        df = current_lines(df)
    df = df.where(~is_blank("line"))
    if header:
        df = df.where(F.col("line_no") != 1)
    return df


def header_lines(lines: DataFrame, entries: tuple[str, ...] = HEADER_ENTRIES) -> DataFrame:
    """The first line of the current delivery of every file of the given entries."""
    df = current_lines(lines.where(F.col("entry_name").isin(list(entries))))
    return df.where(F.col("line_no") == 1)
