"""Staging jobs of the example shop project: ingest, format changes and incremental loads.

Each job writes real tables under a fresh folder of the shared work root
and returns what it stored (a manifest or the rows read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.functions.codecs import q
from tablestage.jobs.common import table
from tablestage.jobs.receipts import LAST_RUN_CUTOFF
from tablestage.operators import tables as tbl
from tablestage.operators.parallel import run_all
from tablestage.operators.storage import fresh_dir
from tablestage.sources.catalog import load_catalog
from tablestage.sources.entries import EXTRA_COL, FILE_COL
from tablestage.sources.ingest import IngestSources, ingest, ingest_new_deliveries

# Raw entries of the example projects, in ingest order.
RAW_ENTRIES = [
    "till_exports", "price_lists", "meter_readings", "returns_log", "store_register", "budget_books", "shop_receipts",
    "flower_samples",
]
LINE_ENTRIES = ["till_exports", "price_lists", "meter_readings", "returns_log", "store_register"]
BUDGET_COLUMN_TYPES = "id BIGINT, name STRING, amount DOUBLE, note STRING, approved BOOLEAN, booked_on DATE"
TABLE_ENTRIES = ["shop_receipts", "flower_samples"]


def project_catalog(spark: SparkSession, data_dir: str) -> dict:
    """The project's catalog; the budget workbooks' columns are declared here, as a workbook stores dates as numbers."""
    catalog = load_catalog(table(spark, data_dir, "catalog_entries"))
    if "budget_books" in catalog:
        catalog["budget_books"]["schema_ddl"] = BUDGET_COLUMN_TYPES
    return catalog


def raw_sources(spark: SparkSession, data_dir: str) -> IngestSources:
    return IngestSources(
        table(spark, data_dir, "source_lines"),
        {"budget_books": table(spark, data_dir, "workbook_cells")},
        {n: table(spark, data_dir, n) for n in TABLE_ENTRIES},
    )


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every raw catalog source into a stored Parquet table; one manifest row per entry."""
    root = fresh_dir(spark, "ingest")
    return ingest(spark, project_catalog(spark, data_dir), RAW_ENTRIES, raw_sources(spark, data_dir), root)


def resume_ingest(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Restart an ingest into ``root``: complete tables are kept, the rest are rewritten whole."""
    m = ingest(spark, project_catalog(spark, data_dir), RAW_ENTRIES, raw_sources(spark, data_dir), root, resume=True)
    return m.select("entry_name", "n_rows")


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries before the last run's cutoff, then only the newer ones, replacing re-delivered files."""
    root = fresh_dir(spark, "ingest_incremental")
    catalog, sources = project_catalog(spark, data_dir), raw_sources(spark, data_dir)
    ingest(spark, catalog, LINE_ENTRIES, sources, root, until=LAST_RUN_CUTOFF)
    return ingest_new_deliveries(spark, catalog, LINE_ENTRIES, sources, root, since=LAST_RUN_CUTOFF)


def load_entry_files(spark: SparkSession, catalog: dict, names: list[str], base: str) -> DataFrame:
    """Load entries from the files under their own paths and store each; one row per entry and stored column.

    A column counts as filled in rows where it is not null, and the surplus cells where there are any.
    """
    root = fresh_dir(spark, "entry_files")
    ingest(spark, catalog, names, IngestSources(base=base), root)

    def profile(name):
        def run():
            rows = tbl.read_raw(spark, f"{root}/{name}").drop(FILE_COL)
            filled = [F.count_if(F.size(EXTRA_COL) > 0) if c == EXTRA_COL else F.count(q(c)) for c in rows.columns]
            n_rows, *counts = rows.agg(F.count(F.lit(1)), *filled).first()
            types = [f.dataType.simpleString().upper().removesuffix("_NTZ") for f in rows.schema.fields]
            return [(name, c, t, n_rows, n) for c, t, n in zip(rows.columns, types, counts)]

        return run

    found = [row for rows in run_all([profile(n) for n in names]) for row in rows]
    return spark.createDataFrame(found, "entry_name string, column_name string, data_type string, n_rows bigint, n_filled bigint")


def catalog_format_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all raw entries as TSV, then move each to Parquet, checking rows before and after."""
    root = fresh_dir(spark, "migration")
    ingest(spark, project_catalog(spark, data_dir), RAW_ENTRIES, raw_sources(spark, data_dir), root, format="tsv")
    def migrate(name):
        return lambda: (name, *tbl.migrate_format(spark, f"{root}/{name}", "parquet"))

    rows = run_all([migrate(n) for n in RAW_ENTRIES])
    return spark.createDataFrame(rows, "entry_name string, n_before bigint, n_after bigint, same_rows boolean, kind string")


def write_receipts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw receipts in the headerless gzip TSV dialect; report the records written."""
    path = fresh_dir(spark, "receipts_tsv")
    rec = tbl.write_table(table(spark, data_dir, "shop_receipts"), path, format="tsv")
    return spark.createDataFrame([(rec.n_rows,)], "n_rows bigint")


def receipts_tsv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw receipts as TSV and read them back with the saved schema."""
    path = fresh_dir(spark, "receipts_tsv")
    tbl.write_table(table(spark, data_dir, "shop_receipts"), path, format="tsv")
    return tbl.read_raw(spark, path)


PORTABLE_TABLES = ["shop_receipts", "source_lines", "workbook_cells", "budget_sheets", "flower_samples"]


def portable_format_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table and requested format, the format used (Parquet falls back to TSV for awkward names); stores each."""
    root = fresh_dir(spark, "portable")
    def store(name, requested):
        def run():
            rec = tbl.write_portable(table(spark, data_dir, name), f"{root}/{name}_{requested}", format=requested)
            return (name, requested, rec.format)

        return run

    rows = run_all([store(n, r) for n in PORTABLE_TABLES for r in ("parquet", "json")])
    return spark.createDataFrame(rows, "table_name string, requested string, format_used string")


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

RECEIPTS_ROWS_SQL = "SELECT * REPLACE (CASE WHEN note = '\\N' THEN NULL ELSE note END AS note) FROM shop_receipts"
