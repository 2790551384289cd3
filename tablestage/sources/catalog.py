"""The data catalog: named sources with a path, a format and load options.

A catalog is a small configuration table (``catalog_entries``) or a plain
dict of entries. ``validate_catalog`` checks entries before anything is
written; ``scan_catalog`` turns an entry into a ``DataFrameReader`` call.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Formats an entry may name. Those Spark reads directly are mapped to readers; workbooks
# arrive as cell tables and pickles are opaque objects that are never loaded as rows.
KNOWN_FORMATS = ("csv", "tsv", "parquet", "json", "orc", "xlsx", "pickle")
SPARK_FORMATS = {"csv": "csv", "tsv": "csv", "parquet": "parquet", "json": "json", "orc": "orc"}


class CatalogError(ValueError):
    """An entry that cannot be loaded."""


def load_catalog(entries: DataFrame, project: str | None = None) -> dict[str, dict[str, Any]]:
    """Catalog entries as a dict keyed by entry name (configuration, read to the driver)."""
    df = entries if project is None else entries.where(F.col("project") == project)
    out = {}
    for r in df.collect():
        d = r.asDict()
        d["load_args"] = dict(d.get("load_args") or {})
        out[d["entry_name"]] = d
    return out


def entry_format(entry: dict[str, Any]) -> str | None:
    fmt = entry.get("file_format")
    return None if fmt is None else fmt.strip().lower()


def entry_schema(entry: dict[str, Any]) -> T.StructType | None:
    """The entry's declared schema (for headerless files), parsed from its DDL text."""
    ddl = entry.get("schema_ddl")
    if not ddl:
        return None
    return T.StructType.fromDDL(ddl) if hasattr(T.StructType, "fromDDL") else T._parse_datatype_string(ddl)


def validate_catalog(entries: DataFrame) -> DataFrame:
    """One row per (entry_name, problem) found before any ingest.

    Problems: ``unknown_format`` (a format outside ``KNOWN_FORMATS``),
    ``no_path`` (a format but no path), ``shared_path`` (another entry has the
    same path). In-memory entries with neither format nor path are fine.
    """
    fmt = F.lower(F.trim(F.col("file_format")))
    known = F.array(*[F.lit(f) for f in KNOWN_FORMATS])
    shared = (
        entries.where(F.col("filepath").isNotNull())
        .groupBy("filepath")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("filepath", F.lit(True).alias("is_shared"))
    )
    e = entries.join(shared, "filepath", "left")
    problems = F.filter(
        F.array(
            F.when(F.col("file_format").isNotNull() & ~F.array_contains(known, fmt), F.lit("unknown_format")),
            F.when(F.col("file_format").isNotNull() & F.col("filepath").isNull(), F.lit("no_path")),
            F.when(F.col("is_shared"), F.lit("shared_path")),
        ),
        lambda p: p.isNotNull(),
    )
    return e.select("entry_name", F.explode(problems).alias("problem"))


def catalog_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog checks over the ``catalog_entries`` table of ``data_dir``."""
    return validate_catalog(spark.read.parquet(f"{data_dir.rstrip('/')}/catalog_entries.parquet"))


def resolve_path(path: str, base: str | None) -> str:
    if base is None or "://" in path or path.startswith("/"):
        return path
    return f"{base.rstrip('/')}/{path}"


def reader_options(entry: dict[str, Any]) -> dict[str, str]:
    """Spark reader options for an entry: CSV has a header and inferred types unless told otherwise."""
    fmt = entry_format(entry)
    args = {k: str(v) for k, v in (entry.get("load_args") or {}).items()}
    if fmt in ("csv", "tsv"):
        args.setdefault("header", "true")
        args.setdefault("inferSchema", "true")
        if fmt == "tsv":
            args.setdefault("sep", "\t")
    return args


def scan_catalog(spark: SparkSession, catalog: dict[str, dict[str, Any]], name: str, base: str | None = None) -> DataFrame:
    """Load a catalog entry's files with Spark, whatever their format.

    A declared schema is applied to headerless delimited files. Unsupported
    formats raise ``CatalogError``.
    """
    if name not in catalog:
        raise CatalogError(f"no catalog entry named {name!r}")
    entry = catalog[name]
    fmt = entry_format(entry)
    if fmt not in SPARK_FORMATS:
        raise CatalogError(f"entry {name!r} has format {entry.get('file_format')!r}, which cannot be read as rows")
    if not entry.get("filepath"):
        raise CatalogError(f"entry {name!r} has no path")
    opts = reader_options(entry)
    reader = spark.read.format(SPARK_FORMATS[fmt]).options(**opts)
    schema = entry_schema(entry)
    if schema is not None:
        reader = reader.schema(schema)
        reader = reader.option("inferSchema", "false")
    return reader.load(resolve_path(entry["filepath"], base))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """Read delimited files; the first row is the header and types are inferred unless overridden."""
    opts = {"header": "true", "inferSchema": "true" if schema is None else "false", **{k: str(v) for k, v in options.items()}}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None, **options: str) -> DataFrame:
    """Read Parquet, projecting ``columns`` so only those are read from storage."""
    df = spark.read.options(**{k: str(v) for k, v in options.items()}).parquet(path)
    return df if columns is None else df.select(columns)


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

VALIDATE_CATALOG_SQL = """
WITH s AS (SELECT filepath FROM catalog_entries WHERE filepath IS NOT NULL GROUP BY filepath HAVING count(*) > 1)
SELECT entry_name, 'unknown_format' AS problem FROM catalog_entries
WHERE file_format IS NOT NULL AND lower(trim(file_format)) NOT IN ('csv','tsv','parquet','json','orc','xlsx','pickle')
UNION ALL
SELECT entry_name, 'no_path' FROM catalog_entries WHERE file_format IS NOT NULL AND filepath IS NULL
UNION ALL
SELECT entry_name, 'shared_path' FROM catalog_entries WHERE filepath IN (SELECT filepath FROM s)
"""
