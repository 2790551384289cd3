"""Stored tables: rows plus a record of their schema, format and kind.

A stored table at ``path`` is laid out as::

    path/_table.json      JSON record (format, kind, schema, current version, row count)
    path/v-<id>/          the rows of one version, written by Spark in the recorded format

Each write goes to a new version folder and the record is replaced only
after the rows are fully written, so a reader never sees partial or doubled
rows, and a write that dies midway leaves the previous version readable.
The record is the table's "complete" marker: a folder without one holds no
table. Overwriting replaces the rows and the schema together.

A table divided into partitions also lists the folders of its rows, so that a
new version can share the folders of partitions it does not change::

    path/_version=<id>/sold_date=2025-01-01/

Kinds are ``table`` (one DataFrame) and ``sheets`` (a sheet set: one
DataFrame whose ``sheet_idx`` column names the sheet). A sheet set is stored
with one folder per sheet, so reading one prunes the others; the folder's name
marks the key, which tells empty text from null.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.codecs import from_text, q, text_columns, to_text
from tablestage.operators import storage

FORMATS = ("parquet", "orc", "json", "tsv", "csv")
KINDS = ("table", "sheets", "folder")
SHEET_KEY = "sheet_idx"
# Partition column of stored sheet sets: "=" and the key's text, or "null".
SHEET_FOLDER = "_sheet"
# Top folder of one version of a partitioned table.
VERSION_FOLDER = "_version"
# Spark's folder name for a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Characters some formats reject in column names; such names make Parquet fall back to TSV.
AWKWARD_NAME_CHARS = (" ", "\n", "\t", ",", ";", "{", "}", "(", ")", "=")

# Text dialect of stored TSV tables: headerless, tab-separated, double-quoted with doubled quotes,
# gzip-compressed UTF-8, null written as \N. Dates travel as ISO-8601 text, nested values as JSON.
TSV_WRITE_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "header": "false",
    "compression": "gzip",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TSV_READ_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "header": "false",
    "encoding": "UTF-8",
    # Stated, not detected: detection looks at a file's first record, which may hold a quoted lone CR.
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class TableError(ValueError):
    """Raised for an invalid table write or read."""


@dataclass
class TableRecord:
    format: str
    kind: str
    schema: T.StructType
    version: str
    n_rows: int | None = None
    options: dict = field(default_factory=dict)
    # Partition folders below the table's path, or None when one version folder holds all rows.
    folders: list[str] | None = None

    def to_json(self) -> str:
        return json.dumps(
            {
                "format": self.format,
                "kind": self.kind,
                "schema": self.schema.json(),
                "version": self.version,
                "n_rows": self.n_rows,
                "options": self.options,
                "folders": self.folders,
            }
        )

    @staticmethod
    def from_json(text: str) -> TableRecord:
        d = json.loads(text)
        return TableRecord(
            format=d["format"],
            kind=d["kind"],
            schema=T.StructType.fromJson(json.loads(d["schema"])),
            version=d["version"],
            n_rows=d.get("n_rows"),
            options=d.get("options") or {},
            folders=d.get("folders"),
        )


def _record_path(path: str) -> str:
    return path.rstrip("/") + "/_table.json"


def read_record(spark: SparkSession, path: str) -> TableRecord | None:
    """The table record at ``path``, or None when no complete table is stored there."""
    text = storage.read_small_text(spark, _record_path(path))
    return TableRecord.from_json(text) if text else None


def _write_record(spark: SparkSession, path: str, record: TableRecord) -> None:
    storage.write_small_text(spark, _record_path(path), record.to_json())


def _bare(path: str) -> str:
    return (path.split(":", 1)[1] if path.startswith("file:") else path).strip("/") + "/"


def _source_roots(df: DataFrame) -> list[str]:
    """The folders that the rows of ``df`` are read from, as its plan names them (no files are listed)."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(j).toString() for j in range(paths.size())]
    return roots


def _check_not_reading(df: DataFrame, path: str) -> None:
    """Refuse to store rows into a table that those rows are read from."""
    for root in _source_roots(df):
        if _bare(root).startswith(_bare(path)):
            raise TableError(f"destination {path!r} is being read by the rows to write ({root})")


def _plain_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def _text_rows(df: DataFrame) -> DataFrame:
    """``df`` with every column as text, in parts of even size.

    Gzip text cannot be split on read, so large inputs are dealt into several files while they are written.
    """
    return to_text(df).hint("rebalance")


def write_tsv(df: DataFrame, path: str, options: dict | None = None) -> None:
    """Write ``df`` as plain files in the TSV dialect, without a table record.

    Headerless, tab-separated, double-quoted with doubled quotes, gzipped
    UTF-8, null as ``\\N``; dates travel as ISO-8601 text and nested values as
    JSON. ``read_tsv_files`` reads such files back in a given schema.
    """
    _text_rows(df).write.mode("errorifexists").options(**{**TSV_WRITE_OPTIONS, **(options or {})}).csv(path)


def read_tsv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_tsv`` in ``schema`` (quoted cells may hold tabs and line breaks)."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    return from_text(spark.read.schema(text_schema).options(**TSV_READ_OPTIONS).csv(path), schema)


def write_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    kind: str = "table",
    key: str = SHEET_KEY,
    options: dict | None = None,
    count_rows: bool = True,
    replace_self: bool = False,
    release_previous: bool = True,
    partition_by: list[str] | None = None,
    notes: dict | None = None,
) -> TableRecord:
    """Store ``df`` at ``path`` in ``format``, replacing any earlier rows and schema.

    Returns the new record, with the number of rows written (counted by an
    observation during the write, not by a second pass). ``notes`` are kept in
    the record's options.
    """
    fmt = format.lower().strip()
    if fmt not in FORMATS:
        raise TableError(f"unsupported format {format!r}; expected one of {FORMATS}")
    if kind not in KINDS:
        raise TableError(f"unknown kind {kind!r}; expected one of {KINDS}")
    if kind == "sheets" and key not in df.columns:
        raise TableError(f"a sheet set needs a {key!r} column")
    if not replace_self:
        _check_not_reading(df, path)
    spark = df.sparkSession
    previous = read_record(spark, path)
    version = _new_version(partitioned=bool(partition_by) and kind != "sheets")
    target = f"{path.rstrip('/')}/{version}"
    storage.mark_created(target)

    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    out = df.observe(obs, F.count(F.lit(1)).alias("n")) if count_rows else df
    if fmt in ("tsv", "csv"):
        out = to_text(out) if partition_by or kind == "sheets" else _text_rows(out)
    if partition_by or kind == "sheets":
        # Rows of one partition value are gathered by one writing task, so a value gets few files instead
        # of one per input task. Adaptive execution splits a value too large for one task (a hot day or
        # sheet) over several tasks and merges small values, from the shuffle's own size statistics.
        if kind == "sheets":
            out = out.withColumn(SHEET_FOLDER, F.coalesce(F.concat(F.lit("="), q(key).cast("string")), F.lit("null")))
        out = out.hint("rebalance", *[q(c) for c in ([SHEET_FOLDER] if kind == "sheets" else partition_by)])
    writer = out.write.mode("errorifexists")
    if kind == "sheets":
        writer = writer.partitionBy(SHEET_FOLDER)
    elif partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt in ("tsv", "csv"):
        writer.options(**{**TSV_WRITE_OPTIONS, **(options or {})}).csv(target)
    else:
        writer.options(**(options or {})).format(fmt).save(target)
    n_rows = int(obs.get["n"]) if count_rows else None
    opts = {**(options or {}), **(notes or {})}
    if kind == "sheets":
        opts["key"] = key
    elif partition_by:
        opts["partition_by"] = ",".join(partition_by)
    record = TableRecord(fmt, kind, _plain_schema(df.schema), version, n_rows, opts)
    if partition_by and kind != "sheets":
        record.folders = _partition_folders(spark, path, version, len(partition_by))
    _write_record(spark, path, record)
    if previous is not None and release_previous:
        release_version(spark, path, previous)
    return record


def _new_version(partitioned: bool) -> str:
    # Written as a partition value, so Spark finds the partitions below several versions in one read.
    return f"{VERSION_FOLDER}={uuid.uuid4().hex[:16]}" if partitioned else f"v-{uuid.uuid4().hex[:16]}"


def _partition_folders(spark: SparkSession, path: str, version: str, levels: int) -> list[str]:
    """The partition folders of a version, relative to ``path``; folder names only, no files are listed."""
    found = [version]
    for _ in range(levels):
        found = [f"{f}/{name}" for f in found for name in storage.folder_names(spark, f"{path.rstrip('/')}/{f}") if "=" in name]
    return sorted(found)


def _partition(folder: str) -> str:
    return folder.split("/", 1)[1]


def _partition_names(values: DataFrame, parts: list[str]) -> set[str]:
    """How the folders of some partition values are named: one short text a partition."""
    named = [F.concat(F.lit(f"{c}="), F.coalesce(q(c).cast("string"), F.lit(NULL_FOLDER))) for c in parts]
    return {r.name for r in values.select(F.concat_ws("/", *named).alias("name")).distinct().collect()}


def overwrite_partitions(
    df: DataFrame,
    path: str,
    touched: DataFrame | None = None,
    add: bool = False,
    n_rows: int | None = None,
    release_previous: bool = True,
) -> TableRecord:
    """Replace only the partitions of a partitioned stored table that ``df`` has rows for.

    The new rows go to folders of their own and the record then names them
    beside the untouched folders of earlier versions, which are neither read
    nor rewritten. A stop before that leaves all old rows readable. Partitions
    that ``touched`` lists (a column for each partition column) are replaced
    also when ``df`` has no rows for them, which removes them. With ``add`` the
    rows join those already in their partitions. ``df`` may read the table itself.
    ``n_rows`` is the table's row count after the write, where it isn't the sum
    of the rows in its files.
    """
    spark = df.sparkSession
    rec = read_record(spark, path)
    if rec is None or "partition_by" not in rec.options:
        raise TableError(f"{path!r} is not a partitioned stored table")
    if rec.format in ("tsv", "csv"):
        raise TableError("partition overwrite needs a binary format")
    parts = rec.options["partition_by"].split(",")
    version = _new_version(partitioned=True)
    target = f"{path.rstrip('/')}/{version}"
    storage.mark_created(target)
    out = df.select([q(f.name) for f in rec.schema.fields]).hint("rebalance", *[q(c) for c in parts])
    out.write.partitionBy(*parts).format(rec.format).save(target)
    new = _partition_folders(spark, path, version, len(parts))
    gone = set() if add else {_partition(f) for f in new}
    if touched is not None:
        gone |= _partition_names(touched, parts)
    replaced = [f for f in rec.folders if _partition(f) in gone or unquote(_partition(f)) in gone]
    if n_rows is None:
        # Counting rows of Parquet or ORC files reads their footers only.
        count = lambda folders: load_version(spark, path, replace(rec, folders=folders)).count()
        n_rows = rec.n_rows - count(replaced) + count(new)
    left = set(rec.folders) - set(replaced)
    record = replace(rec, version=version, folders=[f for f in rec.folders if f in left] + new, n_rows=n_rows)
    _write_record(spark, path, record)
    if release_previous:
        for folder in replaced:
            if storage.created_here(f"{path.rstrip('/')}/{folder}"):
                storage.remove_created(spark, f"{path.rstrip('/')}/{folder}")
    return record


def read_partitions(spark: SparkSession, path: str, values: DataFrame) -> DataFrame:
    """The rows of the partitions that ``values`` lists (a column for each partition column); other folders are not even listed."""
    rec = read_record(spark, path)
    if rec is None or rec.folders is None:
        raise TableError(f"{path!r} is not a partitioned stored table")
    wanted = _partition_names(values, rec.options["partition_by"].split(","))
    folders = [f for f in rec.folders if _partition(f) in wanted or unquote(_partition(f)) in wanted]
    return load_version(spark, path, replace(rec, folders=folders))


def release_version(spark: SparkSession, path: str, record: TableRecord) -> None:
    """Remove a superseded version's files, when this process wrote them."""
    if not record.version:
        return
    for version in {record.version, *[f.split("/", 1)[0] for f in record.folders or []]}:
        old = f"{path.rstrip('/')}/{version}"
        if storage.created_here(old):
            storage.remove_created(spark, old)


def provision(spark: SparkSession, path: str, kind: str = "table", format: str = "parquet") -> TableRecord:
    """Create an empty table (or folder) at ``path``: a record with no rows and no schema yet."""
    if kind not in KINDS:
        raise TableError(f"unknown kind {kind!r}")
    record = TableRecord(format, kind, T.StructType([]), "", 0, {})
    storage.mark_created(path)
    _write_record(spark, path, record)
    return record


def load_version(spark: SparkSession, path: str, rec: TableRecord, folders: list[str] | None = None) -> DataFrame:
    """The rows of a record as stored; ``folders`` names the sheets to read, which leaves the others' files alone."""
    base = f"{path.rstrip('/')}/{rec.version}"
    schema = rec.schema
    if not rec.version or rec.folders == []:
        return spark.createDataFrame([], schema)
    if rec.folders is not None:
        return _load_folders(spark, path, rec)
    folder = [T.StructField(SHEET_FOLDER, T.StringType(), True)] if rec.kind == "sheets" else []
    if rec.format in ("tsv", "csv"):
        text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields] + folder)
        opts = {**TSV_READ_OPTIONS, **{k: v for k, v in rec.options.items() if k in TSV_READ_OPTIONS}}
        df = spark.read.schema(text_schema).options(**opts).option("basePath", base).csv(base)
    else:
        df = spark.read.schema(T.StructType(schema.fields + folder)).format(rec.format).option("basePath", base).load(base)
    if folders is not None:
        df = df.where(q(SHEET_FOLDER).isin(folders))
    df = df.select([q(f.name) for f in schema.fields])
    return from_text(df, schema) if rec.format in ("tsv", "csv") else df


def _load_folders(spark: SparkSession, path: str, rec: TableRecord) -> DataFrame:
    base = path.rstrip("/")
    text = rec.format in ("tsv", "csv")
    fields = [T.StructField(f.name, T.StringType(), True) if text else f for f in rec.schema.fields]
    reader = spark.read.schema(T.StructType([*fields, T.StructField(VERSION_FOLDER, T.StringType(), True)])).option("basePath", base)
    if text:
        reader = reader.options(**{**TSV_READ_OPTIONS, **{k: v for k, v in rec.options.items() if k in TSV_READ_OPTIONS}})
    df = reader.format("csv" if text else rec.format).load([f"{base}/{f}" for f in rec.folders]).select([q(f.name) for f in rec.schema.fields])
    return from_text(df, rec.schema) if text else df


def read_table(spark: SparkSession, path: str, null_token: str | None = "nan", sheets: list[str] | None = None) -> DataFrame:
    """Read a stored table in its recorded schema.

    For a sheet set, text nulls become ``null_token`` (see ``stringify_nulls``)
    so that a null sheet key reads as the key ``'nan'``; pass ``sheets`` to
    read only those sheets, which prunes the other sheets' files.
    """
    rec = read_record(spark, path)
    if rec is None:
        raise TableError(f"no stored table at {path!r}")
    if sheets is not None and rec.kind != "sheets":
        raise TableError(f"{path!r} is no sheet set")
    if "buckets" in rec.options:
        return read_raw(spark, path)
    folders = None if sheets is None else [f"={s}" for s in sheets] + ["null"] * (null_token in sheets)
    df = load_version(spark, path, rec, folders)
    if rec.kind == "sheets" and null_token is not None:
        from tablestage.operators.sheets import stringify_nulls

        df = stringify_nulls(df, null_token)
    return df


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table exactly as stored, without any null-token replacement."""
    rec = read_record(spark, path)
    if rec is None:
        raise TableError(f"no stored table at {path!r}")
    if "buckets" in rec.options:
        from tablestage.operators.keyed import read_keyed

        return read_keyed(spark, path)
    return load_version(spark, path, rec)


def table_kind(spark: SparkSession, path: str) -> str | None:
    rec = read_record(spark, path)
    return None if rec is None else rec.kind


def _layout(rec: TableRecord) -> dict:
    """What a rewrite of a stored table must keep: its kind and how it is divided into folders."""
    parts = None if "buckets" in rec.options else rec.options.get("partition_by")
    return {"kind": rec.kind, "key": rec.options.get("key", SHEET_KEY), "partition_by": parts.split(",") if parts else None}


def convert_format(spark: SparkSession, src: str, dst: str, format: str) -> TableRecord:
    """Rewrite the stored table at ``src`` into ``format`` at ``dst``, keeping rows, schema, kind and partitions."""
    if src.rstrip("/") == dst.rstrip("/"):
        raise TableError("source and destination of a format change must differ")
    rec = read_record(spark, src)
    if rec is None:
        raise TableError(f"no stored table at {src!r}")
    return write_table(read_raw(spark, src), dst, format=format, **_layout(rec))


def migrate_format(spark: SparkSession, path: str, format: str) -> tuple[int, int, bool, str]:
    """Rewrite the table at ``path`` in ``format`` and update its record, keeping rows, schema and kind.

    The new version is compared with the old one by ``checksum``, which shuffles
    no rows, before the old version is released. The old rows are summed up while
    they are rewritten, so they are read once. Returns (n_before, n_after, same_rows, kind).
    """
    rec = read_record(spark, path)
    if rec is None:
        raise TableError(f"no stored table at {path!r}")
    before = read_raw(spark, path)
    sums = Observation(f"sums_{uuid.uuid4().hex[:8]}")
    watched = before.observe(sums, *[c.alias(f"s{i}") for i, c in enumerate(_sums(before))])
    new = write_table(watched, path, format=format, **_layout(rec), replace_self=True, release_previous=False)
    read = tuple(int(sums.get[f"s{i}"]) for i in range(3))
    n_before = rec.n_rows if rec.n_rows is not None else read[0]
    written = checksum(read_raw(spark, path))
    # Tasks that ran twice, say after a lost executor, may be summed up twice: only a second look tells.
    same = read == written or checksum(before) == written
    release_version(spark, path, rec)
    return n_before, new.n_rows, same, rec.kind


def checksum(df: DataFrame) -> tuple[int, int, int]:
    """The number of rows and two sums over their hashes: equal for equal rows in any order, repeated rows counted each time.

    Values are hashed as text, so a table keeps its checksum in every format; a text \\N equals null.
    """
    n, first, second = df.agg(*_sums(df)).first()
    return n, int(first), int(second)


def _sums(df: DataFrame) -> list[Column]:
    """The aggregates of a checksum."""
    cells = [F.concat(F.lit("="), F.when(c != "\\N", c)) for c in text_columns(df.schema)]
    # A hash passes over nulls, so each is given a text that no value has.
    cells = [F.coalesce(c, F.lit("")) for c in cells]
    # Sums are decimals, since whole numbers of 64 bits would overflow.
    total = lambda seed: F.coalesce(F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")), F.lit(0))
    return [F.count(F.lit(1)), total(1), total(2)]


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two DataFrames hold the same multiset of rows (compared as text; a text \\N equals null)."""
    def norm(df: DataFrame) -> DataFrame:
        t = to_text(df)
        return t.select([F.when(q(c) == "\\N", F.lit(None)).otherwise(q(c)).alias(c) for c in t.columns])

    ta, tb = norm(a), norm(b.select([q(c) for c in a.columns]))
    # One shuffle: each distinct row's count in ``a`` minus its count in ``b`` (grouping treats nulls as equal).
    signed = ta.withColumn("_side", F.lit(1)).unionByName(tb.withColumn("_side", F.lit(-1)))
    diff = signed.groupBy([q(c) for c in ta.columns]).agg(F.sum("_side").alias("_diff"))
    return diff.where(F.col("_diff") != 0).isEmpty()


def portable_format(columns: list[str], format: str = "parquet") -> str:
    """The format to store columns in: Parquet falls back to TSV for awkward column names."""
    fmt = format.lower().strip()
    if fmt == "parquet" and any(any(ch in c for ch in AWKWARD_NAME_CHARS) for c in columns):
        return "tsv"
    return fmt


def write_portable(df: DataFrame, path: str, format: str = "parquet", kind: str = "table") -> TableRecord:
    """Store ``df`` in the format ``portable_format`` picks for its column names."""
    return write_table(df, path, format=portable_format(df.columns, format), kind=kind)
