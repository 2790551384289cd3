"""Jobs over the shop chain's raw receipt lines.

Raw till lines arrive dirty, late, re-sent and corrected. The jobs here
conform them into typed rows, reduce them to one current row per receipt
line, and build the store-day totals, price checks and features on top.
All of them are DataFrame plans: per-key reductions use hash aggregation
with map-side partial aggregation, so a hot store or product never has to
fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.codecs import decode_dates as decode_date_cols
from tablestage.functions.codecs import decode_nested as decode_nested_cols
from tablestage.functions.codecs import encode_dates as encode_date_cols
from tablestage.functions.codecs import encode_nested as encode_nested_cols
from tablestage.functions.columns import conform_schema, normalize_doubles, null_profile
from tablestage.functions.parsing import (
    canonical_store,
    finite_or_null,
    parse_double,
    parse_int,
    strip_ws,
    whole_number,
)
from tablestage.jobs.common import SHOP_PROJECT, params, table
from tablestage.operators.steps import apply_step, map_pandas
from tablestage.operators.storage import work_root
from tablestage.sources.lines import cell_values, data_lines

RECEIPT_KEY = ["receipt_id", "line_no"]
# Cutoff of the last incremental run used by the refresh jobs.
LAST_RUN_CUTOFF = dt.datetime(2025, 7, 1, 0, 0, 0)

CONFORMED_COLUMNS = [
    "receipt_id", "line_no", "store", "sku", "qty", "amount", "currency", "sold_at", "sold_date", "arrived_at",
]


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "shop_receipts")


# ---------------------------------------------------------------- column-level jobs


def normalize_receipt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """qty and amount text of every raw line as doubles, so spellings of one number agree."""
    df = receipts(spark, data_dir).select("receipt_id", "line_no", "arrived_at", "qty", "amount")
    return normalize_doubles(df, ["qty", "amount"])


RECEIPT_TARGET = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("sold_on", T.DateType()),
        T.StructField("currency", T.StringType()),
    ]
)


def conform_receipts_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines conformed to the target schema; cells that do not fit are nulled and counted per row."""
    return conform_schema(receipts(spark, data_dir), RECEIPT_TARGET, discard_column="n_discarded")


def receipt_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column (qty as INT, amount as DOUBLE): non-null cells and cells that do not convert."""
    df = receipts(spark, data_dir)
    qty_ok = parse_int("qty").isNotNull()
    amt_ok = parse_double("amount").isNotNull()
    agg = df.agg(
        F.count("qty").alias("qn"),
        F.count_if(F.col("qty").isNotNull() & ~qty_ok).alias("qd"),
        F.count("amount").alias("an"),
        F.count_if(F.col("amount").isNotNull() & ~amt_ok).alias("ad"),
    )
    rows = F.array(
        F.struct(F.lit("qty").alias("column_name"), F.col("qn").alias("n_cells"), F.col("qd").alias("n_discarded")),
        F.struct(F.lit("amount").alias("column_name"), F.col("an").alias("n_cells"), F.col("ad").alias("n_discarded")),
    )
    return agg.select(F.inline(rows)).select(
        "column_name", F.col("n_cells").cast("bigint"), F.col("n_discarded").cast("bigint")
    )


def receipt_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw receipts."""
    return null_profile(receipts(spark, data_dir))


def receipt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four columns of the raw receipts exactly as stored; Parquet reads only these columns."""
    return receipts(spark, data_dir).select("receipt_id", "store_code", "amount", "arrived_at")


def encode_receipt_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """sold_at, sold_on and arrived_at of every raw line as ISO-8601 text."""
    df = receipts(spark, data_dir).select("receipt_id", "line_no", "sold_at", "sold_on", "arrived_at")
    return encode_date_cols(df, suffix="_text")


def decode_receipt_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ISO text of ``encode_receipt_dates`` parsed back into timestamps and dates."""
    enc = encode_receipt_dates(spark, data_dir)
    schema = receipts(spark, data_dir).select("sold_at", "sold_on", "arrived_at").schema
    renamed = enc.select(
        "receipt_id", "line_no",
        F.col("sold_at_text").alias("sold_at"), F.col("sold_on_text").alias("sold_on"),
        F.col("arrived_at_text").alias("arrived_at"),
    )
    return decode_date_cols(renamed, schema)


def encode_receipt_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """tags, attrs and payment of every raw line as compact JSON text."""
    df = receipts(spark, data_dir).select("receipt_id", "line_no", "tags", "attrs", "payment")
    return encode_nested_cols(df, suffix="_json")


def decode_receipt_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON of ``encode_receipt_nested`` parsed back into array, map and struct columns."""
    enc = encode_receipt_nested(spark, data_dir)
    schema = receipts(spark, data_dir).select("tags", "attrs", "payment").schema
    renamed = enc.select(
        "receipt_id", "line_no",
        F.col("tags_json").alias("tags"), F.col("attrs_json").alias("attrs"), F.col("payment_json").alias("payment"),
    )
    return decode_nested_cols(renamed, schema)


def _note_measures(pdf):
    """Code points and lines of each note (a CRLF, lone LF or lone CR is one break)."""
    import pandas as pd

    note = pdf["note"]
    chars = note.str.len()
    breaks = note.str.count(r"\r\n|\r|\n")
    out = pd.DataFrame(
        {
            "receipt_id": pdf["receipt_id"],
            "line_no": pdf["line_no"],
            "arrived_at": pdf["arrived_at"],
            "note_chars": chars.astype("Int32"),
            "note_lines": (breaks + 1).astype("Int32"),
        }
    )
    return out


NOTE_MEASURE_SCHEMA = "receipt_id bigint, line_no int, arrived_at timestamp_ntz, note_chars int, note_lines int"


def measure_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row-local pandas function, run batch by batch on executors: note length in characters and lines."""
    df = receipts(spark, data_dir).select("receipt_id", "line_no", "arrived_at", "note")
    return map_pandas(df, _note_measures, NOTE_MEASURE_SCHEMA)


def _keep_big_amounts(receipts_df: DataFrame, min_amount: float) -> DataFrame:
    amount = parse_double("amount")
    return receipts_df.select("receipt_id", "line_no", "arrived_at", amount.alias("amount")).where(
        F.col("amount").isNotNull() & ~F.isnan("amount") & (F.col("amount") >= F.lit(float(min_amount)))
    )


def big_amount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A step applied unsaved: raw lines with amount >= params:min_amount, bound from the project parameters."""
    out = apply_step(
        _keep_big_amounts,
        ["shop_receipts", "params:min_amount"],
        ["big_lines"],
        {"shop_receipts": receipts(spark, data_dir)},
        params(spark, data_dir, SHOP_PROJECT),
    )
    return out["big_lines"]


# ---------------------------------------------------------------- conformed and primary lines


def conform_lines(raw: DataFrame, currency_default: str = "EUR") -> DataFrame:
    """Typed receipt lines: canonical store, whole qty, finite amount, currency with a default."""
    cur = F.upper(strip_ws("currency"))
    return raw.select(
        "receipt_id",
        "line_no",
        canonical_store("store_code").alias("store"),
        "sku",
        whole_number(parse_double("qty"), "int").alias("qty"),
        finite_or_null(parse_double("amount")).alias("amount"),
        F.when(cur.isNull() | (cur == ""), F.lit(currency_default)).otherwise(cur).alias("currency"),
        "sold_at",
        F.to_date("sold_at").alias("sold_date"),
        "arrived_at",
    )


def latest_per_key(df: DataFrame, key: list[str], order: str = "arrived_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    A hash aggregation of ``max(struct(order, ...))`` – partial aggregation
    drops re-sent rows before the shuffle, and no sort is needed.
    """
    rest = [c for c in df.columns if c not in key]
    best = F.max(F.struct(order, *[c for c in rest if c != order])).alias("best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"best.{c}").alias(c) for c in rest]).select(df.columns)


def primary_lines(conformed: DataFrame) -> DataFrame:
    """One current row per receipt line: the latest arrival wins."""
    return latest_per_key(conformed, RECEIPT_KEY)


def _currency_default(spark: SparkSession, data_dir: str) -> str:
    return params(spark, data_dir, SHOP_PROJECT).get("currency_default") or "EUR"


def receipts_intermediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered raw line, conformed (the intermediate receipts table)."""
    return conform_lines(receipts(spark, data_dir), _currency_default(spark, data_dir))


def receipts_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary receipts: one current conformed row per (receipt_id, line_no)."""
    return primary_lines(receipts_intermediate(spark, data_dir))


# ---------------------------------------------------------------- store-day totals


def store_register_rows(lines: DataFrame) -> DataFrame:
    """One current register row per canonical store from repeated register snapshots.

    Register files carry a header; values are looked up by header name, so
    column order may differ between files.
    """
    body = data_lines(lines, "store_register", header=True)
    heads = data_lines(lines, "store_register", header=False).where(F.col("line_no") == 1)
    heads = heads.select("file_id", F.transform(cell_values("line", ","), lambda c: F.lower(strip_ws(c))).alias("hdr"))
    rows = body.select("file_id", "arrived_at", "line_no", cell_values("line", ",").alias("cells")).join(heads, "file_id")

    def cell(name):
        pos = F.array_position("hdr", name)
        return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))

    region = F.lower(strip_ws(cell("region")))
    typed = rows.select(
        canonical_store(cell("store_code")).alias("store"),
        region.alias("region"),
        F.when(strip_ws(cell("opened_on")).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), strip_ws(cell("opened_on")).try_cast("date")).alias("opened_on"),
        parse_int(cell("floor area m2")).alias("floor_area_m2"),
        F.col("file_id").alias("snapshot_file_id"),
        "arrived_at",
        "line_no",
    ).where(F.col("store").isNotNull())
    best = F.max(F.struct("arrived_at", "snapshot_file_id", "line_no", "region", "opened_on", "floor_area_m2")).alias("b")
    return typed.groupBy("store").agg(best).select(
        "store", "b.region", "b.opened_on", "b.floor_area_m2", "b.snapshot_file_id"
    )


def store_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current store register built from the raw register files."""
    return store_register_rows(table(spark, data_dir, "source_lines"))


def day_totals(primary: DataFrame) -> DataFrame:
    """Totals per (store, sold_date) of primary lines."""
    amt = F.col("amount")
    return primary.groupBy("store", "sold_date").agg(
        F.count_distinct("receipt_id").alias("n_receipts"),
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("gross"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0.0)).alias("refunds"),
        F.count_if(amt.isNull()).alias("n_null_amount"),
    )


def store_day_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary receipts totalled per store and sale date, with the store's region from the register.

    The register has one row per store, so the join is small on one side;
    adaptive execution turns it into a broadcast once its real size is known.
    """
    totals = day_totals(receipts_primary(spark, data_dir))
    reg = store_register(spark, data_dir).select("store", "region")
    out = totals.join(reg, "store", "left")
    return out.select(
        "store", "sold_date", "region",
        F.col("n_receipts").cast("bigint"), F.col("n_lines").cast("bigint"), "gross", "refunds",
        F.col("n_null_amount").cast("bigint"),
    )


def late_receipt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical store and sale date: distinct raw lines, those over 48 hours late, and the largest delay."""
    raw = receipts(spark, data_dir)
    # Rows equal in (receipt_id, line_no, arrived_at) are exact copies: count each once.
    distinct_rows = raw.groupBy("receipt_id", "line_no", "arrived_at").agg(
        F.first("store_code").alias("store_code"), F.first("sold_at").alias("sold_at")
    )
    delay = (F.unix_micros(F.col("arrived_at").cast("timestamp")) - F.unix_micros(F.col("sold_at").cast("timestamp"))) / 3.6e9
    return (
        distinct_rows.select(canonical_store("store_code").alias("store"), F.to_date("sold_at").alias("sold_date"), delay.alias("h"))
        .groupBy("store", "sold_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("h") > 48).alias("n_late"),
            F.max("h").alias("max_delay_hours"),
        )
        .select("store", "sold_date", F.col("n_rows").cast("bigint"), F.col("n_late").cast("bigint"), "max_delay_hours")
    )


# ---------------------------------------------------------------- prices as of the sale date


def price_rows(lines: DataFrame) -> DataFrame:
    """Price list rows (sku, price, valid_from, arrived_at) of the current price files."""
    body = data_lines(lines, "price_lists", header=True)
    cells = cell_values("line", ";")
    rows = body.select("arrived_at", "file_id", cells.alias("c"))
    price_text = F.replace(F.try_element_at("c", F.lit(2)), F.lit(","), F.lit("."))
    vf = strip_ws(F.try_element_at("c", F.lit(3)))
    return rows.select(
        F.try_element_at("c", F.lit(1)).alias("sku"),
        finite_or_null(parse_double(price_text)).alias("price"),
        F.when(vf.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), vf.try_cast("date")).alias("valid_from"),
        "arrived_at",
        "file_id",
    ).where(F.col("sku").isNotNull() & F.col("valid_from").isNotNull() & F.col("price").isNotNull())


def day_prices(prices: DataFrame) -> DataFrame:
    """One price per (sku, valid_from): that of the latest-arrived delivery, then the lower one."""
    best = F.max(F.struct("arrived_at", "file_id", (-F.col("price")).alias("neg_price"))).alias("b")
    return prices.groupBy("sku", "valid_from").agg(best).select("sku", "valid_from", (-F.col("b.neg_price")).alias("price"))


def prices_as_of(pairs: DataFrame, prices: DataFrame) -> DataFrame:
    """For each distinct (sku, sold_date), the price row valid on that date.

    An as-of join without a range join: price rows and sale dates are put in
    one sequence per sku, ordered by date with prices first, and each sale
    date takes the last price seen. Running it on *distinct* (sku, date)
    pairs bounds the window's work per sku by the number of days, however
    many lines a popular product sells.
    """
    day_price = day_prices(prices).select(
        "sku", F.col("valid_from").alias("d"), F.lit(0).alias("kind"),
        F.struct(F.col("price").alias("list_price"), F.col("valid_from").alias("price_from")).alias("p"),
    )
    sales = pairs.select("sku", F.col("sold_date").alias("d"), F.lit(1).alias("kind"),
                         F.lit(None).cast("struct<list_price:double,price_from:date>").alias("p"))
    w = Window.partitionBy("sku").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    seq = day_price.unionByName(sales).withColumn("asof", F.last("p", ignorenulls=True).over(w))
    return seq.where(F.col("kind") == 1).select(
        "sku", F.col("d").alias("sold_date"), F.col("asof.list_price").alias("list_price"), F.col("asof.price_from").alias("price_from")
    )


def attach_prices(primary: DataFrame, prices: DataFrame, tolerance: float) -> DataFrame:
    pairs = primary.select("sku", "sold_date").where(F.col("sku").isNotNull() & F.col("sold_date").isNotNull()).distinct()
    asof = prices_as_of(pairs, prices)
    joined = primary.join(asof, ["sku", "sold_date"], "left")
    unit = F.when(F.col("qty").isNotNull() & (F.col("qty") != 0) & F.col("amount").isNotNull(), F.col("amount") / F.col("qty"))
    with_unit = joined.withColumn("unit_amount", unit)
    off = F.abs(F.col("unit_amount") - F.col("list_price")) > F.lit(float(tolerance)) * F.col("list_price")
    return with_unit.withColumn("off_price", F.when(F.col("unit_amount").isNotNull() & F.col("list_price").isNotNull(), off))


def price_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's list prices with the day they took effect and the change; a repeated price is no change."""
    by_day = Window.partitionBy("sku").orderBy("valid_from")
    prices = day_prices(price_rows(table(spark, data_dir, "source_lines"))).withColumn("previous_price", F.lag("price").over(by_day))
    changed = prices.where(~F.col("price").eqNullSafe(F.col("previous_price")))
    return changed.select("sku", "valid_from", "price", "previous_price", (F.col("price") - F.col("previous_price")).alias("change"))


def receipts_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each primary line with the list price valid on its sale date, flagged when sold off price."""
    p = params(spark, data_dir, SHOP_PROJECT)
    primary = primary_lines(conform_lines(receipts(spark, data_dir), p.get("currency_default") or "EUR"))
    prices = price_rows(table(spark, data_dir, "source_lines"))
    priced = attach_prices(primary, prices, p.get("price_tolerance", 0.05))
    return priced.select("receipt_id", "line_no", "sku", "sold_date", "list_price", "price_from", "unit_amount", "off_price")


# ---------------------------------------------------------------- features and sketches


def rolling_features(daily: DataFrame, window_days: int) -> DataFrame:
    """Per store and day with lines: sums over the trailing ``window_days`` calendar days.

    The window runs over store-day rows (at most one per calendar day per
    store), so its per-store work is bounded by the calendar, not by sales.
    """
    day_no = F.datediff("sold_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("store").orderBy(day_no).rangeBetween(-(window_days - 1), 0)
    return daily.select(
        "store",
        "sold_date",
        F.sum("gross").over(w).alias("gross_28d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_28d"),
        F.sum("n_lines").over(w).cast("bigint").alias("lines_28d"),
    )


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling sales features per store and date from the store-day totals (params:window_days)."""
    window = int(params(spark, data_dir, SHOP_PROJECT).get("window_days") or 28)
    daily = day_totals(receipts_primary(spark, data_dir))
    return rolling_features(daily, window)


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of primary line amounts per store, exact counts."""
    primary = receipts_primary(spark, data_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95], 10000)
    return primary.groupBy("store").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "store", F.col("n").cast("bigint"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def sku_heavy_hitters(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all primary lines.

    Counts per product come from a partial aggregation, so the hottest
    product is pre-counted on every executor before the shuffle; the counts
    here are exact.
    """
    counts = receipts_primary(spark, data_dir).groupBy("sku").agg(F.count(F.lit(1)).alias("n_lines"))
    work_root(spark)  # sets a checkpoint folder in a local session that has none
    counts = counts.checkpoint()
    n_total = counts.agg(F.sum("n_lines")).first()[0] or 0
    return counts.where(F.col("n_lines") >= F.lit(min_share * n_total)).select(
        "sku", F.col("n_lines").cast("bigint"), (F.col("n_lines") / F.lit(float(max(n_total, 1)))).alias("share")
    )


SCALAR_RECEIPT_COLUMNS = [
    "receipt_id", "line_no", "store_code", "sku", "qty", "amount", "currency", "sold_at", "sold_on", "note", "arrived_at",
]


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values per scalar column, from one HyperLogLog sketch of 2^16 registers each.

    Sketches skip empty text, so every text gets a mark in front. They count small sets exactly.
    """
    df = receipts(spark, data_dir)
    sketches = [
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), 16)).alias(c)
        for c in SCALAR_RECEIPT_COLUMNS
    ]
    return df.agg(*sketches).unpivot([], SCALAR_RECEIPT_COLUMNS, "column_name", "n_distinct")


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _num_sql(x: str, special: bool = True) -> str:
    t = f"trim({x}, {_WS})"
    out = (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST({t} AS DOUBLE) "
    )
    if special:
        out += (
            f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN CAST('nan' AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+]?infinity') THEN CAST('inf' AS DOUBLE) "
            f"WHEN lower({t}) = '-infinity' THEN CAST('-inf' AS DOUBLE) "
        )
    return out + "END"


def _int_sql(x: str, typ: str = "INTEGER") -> str:
    t = f"trim({x}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {typ}) END"


def _store_sql(x: str) -> str:
    u = f"upper(trim({x}, {_WS}))"
    return f"CASE WHEN {u} LIKE 'ST%' AND {u} NOT LIKE 'ST-%' THEN 'ST-' || substr({u}, 3) ELSE {u} END"


def _finite_sql(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN {x} END"


NORMALIZED_NUMBERS_SQL = f"""
SELECT receipt_id, line_no, arrived_at, {_num_sql('qty')} AS qty, {_num_sql('amount')} AS amount
FROM shop_receipts
"""

CONFORMED_RECEIPTS_SQL = f"""
SELECT receipt_id, line_no, {_int_sql('qty')} AS qty, {_num_sql('amount')} AS amount, sold_on, currency,
       CAST((qty IS NOT NULL AND {_int_sql('qty')} IS NULL)::INT
          + (amount IS NOT NULL AND {_num_sql('amount')} IS NULL)::INT AS INTEGER) AS n_discarded
FROM shop_receipts
"""

MISMATCH_COUNTS_SQL = f"""
SELECT 'qty' AS column_name, count(qty)::BIGINT AS n_cells,
       count(*) FILTER (WHERE qty IS NOT NULL AND {_int_sql('qty')} IS NULL)::BIGINT AS n_discarded
FROM shop_receipts
UNION ALL
SELECT 'amount', count(amount)::BIGINT,
       count(*) FILTER (WHERE amount IS NOT NULL AND {_num_sql('amount')} IS NULL)::BIGINT
FROM shop_receipts
"""

RECEIPT_COLUMNS_SQL = "SELECT receipt_id, store_code, amount, arrived_at FROM shop_receipts"

ENCODED_DATES_SQL = """
SELECT receipt_id, line_no, strftime(sold_at, '%Y-%m-%dT%H:%M:%S.%f') AS sold_at_text,
       strftime(sold_on, '%Y-%m-%d') AS sold_on_text, strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%f') AS arrived_at_text
FROM shop_receipts
"""

DECODED_DATES_SQL = "SELECT receipt_id, line_no, sold_at, sold_on, arrived_at FROM shop_receipts"

BIG_AMOUNT_LINES_SQL = f"""
SELECT receipt_id, line_no, arrived_at, {_num_sql('amount')} AS amount FROM shop_receipts
WHERE {_num_sql('amount')} >= 100.0 AND NOT isnan({_num_sql('amount')})
"""

_CONFORMED_SQL = f"""
SELECT receipt_id, line_no, {_store_sql('store_code')} AS store, sku,
       CASE WHEN {_num_sql('qty')} = floor({_num_sql('qty')}) AND abs({_num_sql('qty')}) < 2147483648
            THEN CAST({_num_sql('qty')} AS INTEGER) END AS qty,
       {_finite_sql(_num_sql('amount'))} AS amount,
       COALESCE(NULLIF(upper(trim(currency, {_WS})), ''), 'EUR') AS currency,
       sold_at, CAST(sold_at AS DATE) AS sold_date, arrived_at
FROM shop_receipts
"""

RECEIPTS_INT_SQL = _CONFORMED_SQL

RECEIPTS_PRIMARY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY arrived_at DESC) AS rn FROM ({_CONFORMED_SQL})
) WHERE rn = 1
"""

LATE_RECEIPTS_SQL = f"""
WITH d AS (SELECT DISTINCT receipt_id, line_no, arrived_at, store_code, sold_at FROM shop_receipts)
SELECT {_store_sql('store_code')} AS store, CAST(sold_at AS DATE) AS sold_date, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(sold_at) > 172800000000::BIGINT)::BIGINT AS n_late,
       max((epoch_us(arrived_at) - epoch_us(sold_at)) / 3.6e9) AS max_delay_hours
FROM d GROUP BY 1, 2
"""

AMOUNT_COUNTS_BY_STORE_SQL = f"""
SELECT store, count(amount)::BIGINT AS n FROM ({RECEIPTS_PRIMARY_SQL}) WHERE amount IS NOT NULL GROUP BY store
"""


# ---------------------------------------------------------------- stored tables of the receipts flow


def _store(spark: SparkSession, df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    from tablestage.operators.storage import fresh_dir
    from tablestage.operators.tables import read_raw, write_table

    path = fresh_dir(spark, label)
    write_table(df, path, partition_by=partition_by)
    return read_raw(spark, path)


def receipts_int_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intermediate receipts stored as a table (replacing earlier contents) and read back."""
    return _store(spark, receipts_intermediate(spark, data_dir), "receipts_int")


def receipts_primary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary receipts stored as a table and read back."""
    return _store(spark, receipts_primary(spark, data_dir), "receipts_primary")


def store_day_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-day master table stored partitioned by sale date and read back."""
    return _store(spark, store_day_master(spark, data_dir), "store_day_master", ["sold_date"])


def store_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling store features stored as the model-input table and read back."""
    return _store(spark, store_features(spark, data_dir), "store_features")


def conform_receipts_with_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conform_receipts_schema`` after a pass that warns with the discarded cells per column."""
    from tablestage.functions.columns import warn_discards
    from pyspark.sql import Observation

    obs = Observation("receipt_discards")
    df = conform_schema(receipts(spark, data_dir), RECEIPT_TARGET, observation=obs)
    df.write.format("noop").mode("overwrite").save()
    warn_discards(obs)
    return conform_receipts_schema(spark, data_dir)

_LATEST_FILES_SQL = """
latest AS (
  SELECT file_path, arg_max(file_id, (arrived_at, file_id)) AS file_id
  FROM (SELECT DISTINCT file_path, file_id, arrived_at FROM source_lines) GROUP BY file_path
), cur AS (SELECT s.* FROM source_lines s JOIN latest USING (file_path, file_id))
"""

STORE_REGISTER_SQL = f"""
WITH {_LATEST_FILES_SQL},
r AS (
  SELECT file_id, arrived_at, line_no, string_split(line, ',') AS c FROM cur
  WHERE entry_name = 'store_register' AND line_no <> 1 AND trim(line, {_WS}) <> ''
),
t AS (
  SELECT {_store_sql("nullif(c[1], '')")} AS store, lower(trim(nullif(c[2], ''), {_WS})) AS region,
         CASE WHEN regexp_full_match(trim(c[3], {_WS}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim(c[3], {_WS}) AS DATE) END AS opened_on,
         {_int_sql("nullif(c[4], '')")} AS floor_area_m2, file_id AS snapshot_file_id, arrived_at, line_no
  FROM r
)
SELECT store, arg_max(region, (arrived_at, snapshot_file_id, line_no)) AS region,
       arg_max(opened_on, (arrived_at, snapshot_file_id, line_no)) AS opened_on,
       arg_max(floor_area_m2, (arrived_at, snapshot_file_id, line_no)) AS floor_area_m2,
       arg_max(snapshot_file_id, (arrived_at, snapshot_file_id, line_no)) AS snapshot_file_id
FROM t WHERE store IS NOT NULL GROUP BY store
"""

STORE_DAY_MASTER_SQL = f"""
WITH p AS ({RECEIPTS_PRIMARY_SQL}), reg AS ({STORE_REGISTER_SQL})
SELECT p.store, sold_date, reg.region, count(DISTINCT receipt_id)::BIGINT AS n_receipts, count(*)::BIGINT AS n_lines,
       COALESCE(sum(amount), 0.0) AS gross, COALESCE(sum(amount) FILTER (WHERE amount < 0), 0.0) AS refunds,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS n_null_amount
FROM p LEFT JOIN reg ON p.store = reg.store
GROUP BY p.store, sold_date, reg.region
"""

STORE_FEATURES_SQL = f"""
WITH d AS (
  SELECT store, sold_date, count(*) AS n_lines, COALESCE(sum(amount), 0.0) AS gross FROM ({RECEIPTS_PRIMARY_SQL}) GROUP BY 1, 2
)
SELECT a.store, a.sold_date, sum(b.gross) AS gross_28d, count(*)::INT AS days_28d, sum(b.n_lines)::BIGINT AS lines_28d
FROM d a JOIN d b ON a.store = b.store AND b.sold_date BETWEEN a.sold_date - INTERVAL 27 DAY AND a.sold_date
GROUP BY a.store, a.sold_date
"""

_DAY_PRICES_SQL = f"""{_LATEST_FILES_SQL},
r AS (
  SELECT file_id, arrived_at, string_split(line, ';') AS c FROM cur
  WHERE entry_name = 'price_lists' AND line_no <> 1 AND trim(line, {_WS}) <> ''
),
pr AS (
  SELECT nullif(c[1], '') AS sku, {_num_sql("replace(c[2], ',', '.')")} AS price,
         CASE WHEN regexp_full_match(trim(c[3], {_WS}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim(c[3], {_WS}) AS DATE) END AS valid_from,
         arrived_at, file_id
  FROM r
),
best AS (
  SELECT sku, valid_from, arg_max(price, (arrived_at, file_id, -price)) AS list_price FROM pr
  WHERE sku IS NOT NULL AND valid_from IS NOT NULL AND isfinite(price)
  GROUP BY sku, valid_from
)"""

PRICED_RECEIPTS_SQL = f"""
WITH {_DAY_PRICES_SQL},
p AS ({RECEIPTS_PRIMARY_SQL})
SELECT p.receipt_id, p.line_no, p.sku, p.sold_date, b.list_price, b.valid_from AS price_from,
       CASE WHEN p.qty IS NOT NULL AND p.qty <> 0 AND p.amount IS NOT NULL THEN p.amount / p.qty END AS unit_amount,
       CASE WHEN p.qty IS NOT NULL AND p.qty <> 0 AND p.amount IS NOT NULL AND b.list_price IS NOT NULL
            THEN abs(p.amount / p.qty - b.list_price) > 0.05 * b.list_price END AS off_price
FROM p ASOF LEFT JOIN best b ON p.sku = b.sku AND p.sold_date >= b.valid_from
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE {cond}) > 0 AS has_null, "
    f"count(*) FILTER (WHERE {cond})::BIGINT AS n_missing FROM shop_receipts"
    for i, (c, cond) in enumerate(
        (c, f"{c} IS NULL OR isnan({c})" if c == "disc_rate" else f"{c} IS NULL")
        for c in [
            "receipt_id", "line_no", "store_code", "sku", "qty", "amount", "unit_price", "disc_rate", "currency",
            "sold_at", "sold_on", "tags", "attrs", "payment", "note", "arrived_at",
        ]
    )
)

SKU_HEAVY_HITTERS_SQL = f"""
WITH p AS ({RECEIPTS_PRIMARY_SQL}), n AS (SELECT count(*) AS total FROM p)
SELECT sku, count(*)::BIGINT AS n_lines, count(*) / any_value(total) AS share FROM p, n
GROUP BY sku HAVING count(*) >= 0.01 * any_value(total)
"""

PRICE_CHANGES_SQL = f"""
WITH {_DAY_PRICES_SQL},
h AS (SELECT *, lag(list_price) OVER (PARTITION BY sku ORDER BY valid_from) AS previous_price FROM best)
SELECT sku, valid_from, list_price AS price, previous_price, list_price - previous_price AS change
FROM h WHERE previous_price IS DISTINCT FROM list_price
"""
