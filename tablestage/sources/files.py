"""Raw delimited files on storage: export lines as files, and read files tolerantly.

``export_lines`` writes delivered lines back out as one text file per source
path (as a source system would deliver them); ``read_lines`` reads files as
lines tagged with their file; ``read_tsv`` is the tolerant read of headerless
delimited files with a declared schema, sharing its typing rules with the
line-based scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.sources.delimited import METER_NULL_TOKENS, tolerant_select
from tablestage.sources.lines import cell_values, is_blank


def export_lines(lines: DataFrame, root: str) -> None:
    """Write each ``file_path``'s lines, in line order, as one text file under ``root/file_path=<path>/``."""
    (
        lines.select("file_path", "line_no", "line")
        .repartition("file_path")
        .sortWithinPartitions("file_path", "line_no")
        .drop("line_no")
        .write.mode("errorifexists")
        .partitionBy("file_path")
        .text(root)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path`` with the file it came from (and any partition columns of the folder)."""
    df = spark.read.text(path)
    others = [c for c in df.columns if c != "value"]
    return df.select(F.input_file_name().alias("source_file"), *others, F.col("value").alias("line"))


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_extra: int | None = None,
    sep: str = "\t",
    null_tokens: tuple[str, ...] = METER_NULL_TOKENS,
) -> DataFrame:
    """Tolerant read of headerless delimited files: short rows padded, surplus cells kept, unfit cells nulled.

    Blank lines are skipped. An unreadable file (for example a truncated gzip
    file) fails the read.
    """
    fields = [(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema.fields]
    rows = read_lines(spark, path).where(~is_blank("line"))
    keep = [c for c in rows.columns if c != "line"]
    cells = rows.select(*keep, cell_values("line", sep, null_tokens).alias("cells"))
    return cells.select(*keep, *tolerant_select("cells", fields, max_extra))
