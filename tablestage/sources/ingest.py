"""Ingest: copy every raw catalog source into a stored table.

An entry's rows come from the files its ``filepath`` matches, or are handed
over: delimited files as lines, workbooks as cells, columnar sources as
tables. Each entry is read with its catalog settings into a DataFrame and
stored with ``write_table``, which records the schema and kind and marks the
table complete only after its rows are written. All entries are validated
before anything is written.

Tables of delimited files keep where every row came from (``_file_path`` and,
if delivered, ``_line_no``, ``_file_id``, ``_arrived_at``) and are divided into buckets by file, so a re-delivered file's
rows can later be replaced without rewriting the table.
"""

from __future__ import annotations

import datetime as dt
from contextlib import nullcontext
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.functions.codecs import q
from tablestage.operators import storage
from tablestage.operators import tables as tbl
from tablestage.operators.keyed import replace_groups, write_groups
from tablestage.operators.parallel import run_all
from tablestage.operators.sheets import SHEET_KEY
from tablestage.sources.catalog import CatalogError, entry_format, scan_catalog
from tablestage.sources.entries import ARRIVED_COL, EXTRA_COL, FILE_COL, ORIGIN, delivered_cells, file_cells, typed_table
from tablestage.sources.lines import current_files, current_lines
from tablestage.sources.workbooks import book_schema, path_cells, scan_workbooks

LINE_FORMATS = ("csv", "tsv")
WORKBOOK_FORMATS = ("xlsx",)
TABLE_FORMATS = ("parquet", "json", "orc")
INGESTABLE = LINE_FORMATS + WORKBOOK_FORMATS + TABLE_FORMATS


@dataclass
class IngestSources:
    """Where the raw rows of a project's entries come from.

    ``lines``: one row per physical line of delimited files (with entry_name,
    file_id, file_path, line_no, line, arrived_at); ``cells``: entry name to
    one row per workbook cell; ``tables``: entry name to a DataFrame of an
    already columnar source. What is not handed over here is loaded from the
    entry's own ``filepath``, relative to ``base``.
    """

    lines: DataFrame | None = None
    cells: dict[str, DataFrame] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    base: str | None = None


def _handed_over(fmt: str, name: str, sources: IngestSources) -> bool:
    if fmt in LINE_FORMATS:
        return sources.lines is not None
    return name in (sources.cells if fmt in WORKBOOK_FORMATS else sources.tables)


def validate_entries(catalog: dict[str, dict[str, Any]], names: list[str], sources: IngestSources) -> None:
    """Fail before any write when a name is unknown or its format cannot be ingested."""
    problems = []
    for n in names:
        if n not in catalog:
            problems.append(f"{n!r}: not in the catalog")
            continue
        fmt = entry_format(catalog[n])
        if fmt not in INGESTABLE:
            problems.append(f"{n!r}: format {catalog[n].get('file_format')!r} cannot be ingested")
        elif not _handed_over(fmt, n, sources) and not catalog[n].get("filepath"):
            problems.append(f"{n!r}: neither rows nor a path to load")
    if problems:
        raise CatalogError("cannot ingest: " + "; ".join(problems))


def arrived_lines(lines: DataFrame, names: list[str], since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Lines of the named entries that arrived in [since, until)."""
    df = lines.where(F.col("entry_name").isin(names))
    if since is not None:
        df = df.where(F.col("arrived_at") >= F.lit(since))
    if until is not None:
        df = df.where(F.col("arrived_at") < F.lit(until))
    return df


def entry_rows(spark: SparkSession, catalog: dict[str, dict[str, Any]], name: str, sources: IngestSources,
               until: dt.datetime | None = None, files: DataFrame | None = None) -> tuple[DataFrame, str]:
    """An entry's rows and kind ('table', or 'sheets' for workbooks).

    ``files`` lists the current deliveries of entries handed over as lines (see ``current_files``), if known.
    """
    entry = catalog[name]
    fmt = entry_format(entry)
    given = _handed_over(fmt, name, sources)
    if fmt in LINE_FORMATS:
        if given:
            own = None if files is None else files.where(F.col("entry_name") == name)
            found = delivered_cells(entry, current_lines(arrived_lines(sources.lines, [name], until=until), own), own)
        else:
            found = file_cells(spark, entry, sources.base)
        return typed_table(entry, *found), "table"
    if fmt in WORKBOOK_FORMATS:
        cells = sources.cells[name] if given else path_cells(spark, entry, sources.base)
        schema = book_schema(entry, cells)
        return scan_workbooks(cells, schema).select(*[q(f.name) for f in schema.fields], SHEET_KEY), "sheets"
    return sources.tables[name] if given else scan_catalog(spark, catalog, name, sources.base), "table"


def _store_rows(rows: DataFrame, path: str, format: str, kind: str, **options) -> tbl.TableRecord:
    """Store an entry's rows; those of delivered files so that single files can be replaced, where the format allows it."""
    if ARRIVED_COL in rows.columns and kind == "table" and format not in LINE_FORMATS:
        return write_groups(rows, path, [FILE_COL], format=format, **options)
    return tbl.write_table(rows, path, format=format, kind=kind, **options)


def ingest(
    spark: SparkSession,
    catalog: dict[str, dict[str, Any]],
    names: list[str],
    sources: IngestSources,
    root: str,
    format: str = "parquet",
    resume: bool = False,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Store every named entry under ``root/<name>`` and return a manifest (entry_name, format, kind, n_rows).

    With ``resume``, entries whose table is already recorded complete are
    skipped; any other entry is rewritten whole. ``until`` ingests only
    deliveries that arrived before that time. Entries are stored by
    concurrent jobs; each table is recorded complete on its own. Which
    deliveries are current is found once for all entries.
    """
    validate_entries(catalog, names, sources)
    paths = {n: f"{root.rstrip('/')}/{n}" for n in names}
    records = {n: tbl.read_record(spark, paths[n]) if resume else None for n in names}

    def store(name: str, files: DataFrame | None):
        def run():
            rows, kind = entry_rows(spark, catalog, name, sources, until=until, files=files)
            return _store_rows(rows, paths[name], format, kind)

        return run

    missing = [n for n in names if records[n] is None]
    delivered = [n for n in missing if sources.lines is not None and entry_format(catalog[n]) in LINE_FORMATS]
    current = current_files(arrived_lines(sources.lines, delivered, until=until)) if delivered else None
    with storage.kept(current, "deliveries") if delivered else nullcontext() as files:
        records |= zip(missing, run_all([store(n, files) for n in missing]))
    manifest = [(n, records[n].format, records[n].kind, records[n].n_rows) for n in names]
    return spark.createDataFrame(manifest, "entry_name string, format string, kind string, n_rows bigint")


def ingest_new_deliveries(
    spark: SparkSession,
    catalog: dict[str, dict[str, Any]],
    names: list[str],
    sources: IngestSources,
    root: str,
    since: dt.datetime,
) -> DataFrame:
    """Bring stored line-based tables up to date with deliveries arriving at or after ``since``.

    Only new deliveries are read. A path delivered again replaces all of its
    earlier rows; files not delivered again keep theirs, and only the buckets
    of replaced files are rewritten. A table without new deliveries is not
    written, and one stored as text is written anew. Where new files bring
    another column or values that need a wider type, the entry's table is
    loaded anew from all current deliveries. Returns per entry the new paths,
    the replaced paths and the stored row count.
    """
    validate_entries(catalog, names, sources)
    new_files = current_files(arrived_lines(sources.lines, names, since=since))
    old_paths = arrived_lines(sources.lines, names, until=since).select("entry_name", "file_path", F.lit(True).alias("old")).distinct()
    report = []
    with storage.kept(new_files.join(old_paths, ["entry_name", "file_path"], "left"), "new-deliveries") as files:
        paths = files.select("entry_name", "file_path", "old").distinct()
        counts = {r.entry_name: r for r in paths.groupBy("entry_name").agg(
            F.count_if(F.col("old").isNull()).alias("new_files"), F.count_if(F.col("old")).alias("replaced_files")
        ).collect()}
        for name in names:
            path = f"{root.rstrip('/')}/{name}"
            stored, rec = tbl.read_raw(spark, path), tbl.read_record(spark, path)
            if name not in counts:
                report.append((name, 0, 0, rec.n_rows))
                continue
            own = files.where(F.col("entry_name") == name)
            new_lines = current_lines(arrived_lines(sources.lines, [name], since=since), own)
            known = {f.name: f.dataType for f in stored.schema.fields if f.name not in (*ORIGIN, EXTRA_COL)}
            new_rows = typed_table(catalog[name], *delivered_cells(catalog[name], new_lines, own), known=known)
            changed = own.select(F.col("file_path").alias(FILE_COL)).distinct()
            if new_rows is None:
                ingest(spark, catalog, [name], sources, root, format=rec.format)
                rec = tbl.read_record(spark, path)
            elif "buckets" in rec.options:
                rec = replace_groups(new_rows, changed, path)
            else:
                merged = stored.join(changed, FILE_COL, "left_anti").unionByName(new_rows, allowMissingColumns=True)
                rec = tbl.write_table(merged, path, format=rec.format, replace_self=True)
            report.append((name, int(counts[name].new_files), int(counts[name].replaced_files), rec.n_rows))
    return spark.createDataFrame(report, "entry_name string, new_files bigint, replaced_files bigint, n_rows bigint")
