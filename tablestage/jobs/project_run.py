"""The example projects deployed and run as steps over stored tables.

Each function below is one step of the shop or flower project's flow, a
plain function from DataFrames and parameter values to DataFrames. The
registry maps the flow's function names to them, so a deployed project's
job specs can be executed with ``run_project``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.functions.parsing import canonical_label, canonical_store, finite_or_null, parse_double, strip_ws
from tablestage.jobs import flowers
from tablestage.jobs.budgets import budget_vs_actual_months
from tablestage.jobs.common import FLOWER_PROJECT, SHOP_PROJECT, params, table
from tablestage.jobs.receipts import LAST_RUN_CUTOFF, attach_prices, conform_lines, day_totals, primary_lines, rolling_features
from tablestage.jobs.staging import RAW_ENTRIES, project_catalog, raw_sources
from tablestage.operators import tables as tbl
from tablestage.operators.steps import run_step, sheet_outputs
from tablestage.operators.storage import fresh_dir
from tablestage.plans.deploy import clear, deploy, project_root, run_project
from tablestage.sources.entries import ARRIVED_COL, DELIVERY_COL, LINE_COL
from tablestage.sources.ingest import ingest, ingest_new_deliveries

log = logging.getLogger(__name__)
EXCLUDED_FROM_RESET = ["workspace", "flower_samples"]
AUDIT_TABLE = "_audit"


# ---------------------------------------------------------------- shop project steps


def conform_receipts(shop_receipts: DataFrame, currency_default: str) -> DataFrame:
    return conform_lines(shop_receipts, currency_default or "EUR")


@sheet_outputs("budget_sheets")
def stack_budgets(budget_books: DataFrame) -> DataFrame:
    return budget_books.select("id", "name", "amount", "note", "booked_on", "sheet_idx")


def parse_meters(meter_readings: DataFrame, parameters: dict) -> DataFrame:
    limits = parameters.get("meter_limits") or {"low": 0, "high": 45.5}
    r = F.col("reading")
    valid = finite_or_null(r).isNotNull() & (r >= float(limits["low"])) & (r <= float(limits["high"]))
    return meter_readings.select("device_id", "read_at", "reading", "status", valid.alias("valid"))


def dedupe_receipts(receipts_int: DataFrame) -> DataFrame:
    return primary_lines(receipts_int)


def attach_list_prices(receipts_primary: DataFrame, price_lists: DataFrame, price_tolerance: float) -> DataFrame:
    price = finite_or_null(parse_double(F.replace(F.col("price").cast("string"), F.lit(","), F.lit("."))))
    prices = price_lists.select(
        "sku", price.alias("price"), F.col("valid_from").cast("date").alias("valid_from"),
        F.col(ARRIVED_COL).alias("arrived_at"), F.col(DELIVERY_COL).alias("file_id"),
    ).where(F.col("sku").isNotNull() & F.col("valid_from").isNotNull() & F.col("price").isNotNull())
    return attach_prices(receipts_primary, prices, float(price_tolerance))


def clean_returns(returns_log: DataFrame) -> DataFrame:
    reason = F.lower(strip_ws("reason"))
    return returns_log.select("receipt", "sku", "qty", F.when(reason != "", reason).alias("reason"))


def store_day(priced_receipts: DataFrame, returns_primary: DataFrame, store_register: DataFrame) -> DataFrame:
    totals = day_totals(priced_receipts)
    sold = priced_receipts.select(F.col("receipt_id").alias("receipt"), "store", "sold_date").distinct()
    returned = returns_primary.join(sold, "receipt").groupBy("store", "sold_date").agg(F.count(F.lit(1)).alias("n_returned"))
    latest = F.max_by(F.lower(strip_ws("region")), F.struct(ARRIVED_COL, DELIVERY_COL, LINE_COL)).alias("region")
    region = store_register.where(F.col("store_code").isNotNull()).groupBy(canonical_store("store_code").alias("store")).agg(latest)
    out = totals.join(returned, ["store", "sold_date"], "left").join(region, "store", "left")
    return out.withColumn("n_returned", F.coalesce("n_returned", F.lit(0)).cast("bigint"))


def budget_vs_actual(store_day_totals: DataFrame, budget_sheets: DataFrame):
    months = budget_vs_actual_months(store_day_totals, budget_sheets)
    years = months.groupBy(F.year("month").alias("year")).agg(
        F.sum("budget").alias("budget"), F.sum("actual").alias("actual"), F.sum("gap").alias("gap")
    )
    return years, months


def store_features_step(store_day_totals: DataFrame, meter_int: DataFrame, window_days: int) -> DataFrame:
    return rolling_features(store_day_totals, int(window_days))


def audit_step(audit_path: str):
    """A step without outputs: counts the rows of its inputs and appends them to an audit table."""

    def audit(*inputs: DataFrame) -> None:
        spark = inputs[0].sparkSession
        counts = [(i, df.count()) for i, df in enumerate(inputs)]
        log.info("audit counts: %s", counts)
        tbl.write_table(spark.createDataFrame(counts, "input_index int, n_rows bigint"), audit_path)

    return audit


# ---------------------------------------------------------------- flower project steps


def predict(example_model: DataFrame, example_test_x: DataFrame) -> DataFrame:
    classes = [c for c in flowers.DEFAULT_CLASSES]
    w = flowers.weights_dict(example_model, classes)
    return example_test_x.select("sample_id", flowers.score_columns(w, classes).alias("predicted"))


def report_accuracy_step(audit_path: str):
    def report(example_predictions: DataFrame, example_test_y: DataFrame) -> None:
        spark = example_predictions.sparkSession
        acc = example_predictions.join(example_test_y, "sample_id").agg(
            F.count(F.lit(1)).alias("n_test"), F.avg((F.col("predicted") == F.col("species")).cast("double")).alias("accuracy")
        )
        tbl.write_table(acc, audit_path)
        log.info("accuracy: %s", acc.first())

    return report


@sheet_outputs("species_sheets")
def by_species(example_predictions: DataFrame, flower_samples: DataFrame) -> DataFrame:
    key = F.coalesce(F.col("predicted"), canonical_label("species"), F.lit("nan"))
    joined = flower_samples.join(example_predictions, "sample_id", "left")
    return joined.select("sample_id", *flowers.FEATURES, "site", key.alias("sheet_idx"))


def tune_step(labels_path: str, parameters: dict):
    """A step that trains the example classifier with another learning rate; the split step stores the labels at ``labels_path``."""

    def tune(example_train_x: DataFrame, lr: float) -> DataFrame:
        labels = tbl.read_table(example_train_x.sparkSession, labels_path)
        return flowers.train_model(example_train_x, labels, {**parameters, "example_learning_rate": lr})

    return tune


def step_functions(proot: str, parameters: dict | None = None) -> dict:
    """Function name in the flow -> step function, for a project with these parameters."""
    return {
        "conform_receipts": conform_receipts,
        "stack_budgets": stack_budgets,
        "parse_meters": parse_meters,
        "dedupe_receipts": dedupe_receipts,
        "attach_prices": attach_list_prices,
        "clean_returns": clean_returns,
        "store_day": store_day,
        "budget_vs_actual": budget_vs_actual,
        "store_features": store_features_step,
        "audit_log": audit_step(f"{proot}/{AUDIT_TABLE}"),
        "split_data": flowers.split_data,
        "train_model": flowers.train_model,
        "predict": predict,
        "report_accuracy": report_accuracy_step(f"{proot}/{AUDIT_TABLE}"),
        "by_species": by_species,
        "tune": tune_step(f"{proot}/example_train_y", parameters or {}),
    }


# ---------------------------------------------------------------- jobs


def deploy_projects(spark: SparkSession, data_dir: str, root: str, load_raw: bool = True) -> DataFrame:
    return deploy(
        spark,
        table(spark, data_dir, "flow_nodes"),
        table(spark, data_dir, "catalog_entries"),
        project_catalog(spark, data_dir),
        raw_sources(spark, data_dir),
        root,
        ingestable=RAW_ENTRIES,
        load_raw=load_raw,
    )


def deploy_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy both example projects: empty datasets, job specs, zones, and raw inputs loaded."""
    return deploy_projects(spark, data_dir, fresh_dir(spark, "deploy"))


def clear_project_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy both projects, then reset them twice, sparing excluded names; the second reset's report."""
    root = fresh_dir(spark, "deploy")
    deployed = deploy_projects(spark, data_dir, root).collect()
    objs = [(r.project, r.dataset, r.storage) for r in deployed]
    zones: dict[str, list[str]] = {}
    for r in deployed:
        if r.zone is not None and r.zone not in zones.setdefault(r.project, []):
            zones[r.project].append(r.zone)
    clear(spark, root, objs, zones, EXCLUDED_FROM_RESET)
    return clear(spark, root, objs, zones, EXCLUDED_FROM_RESET)


def run_deployed(spark: SparkSession, data_dir: str, root: str, only_changed: bool = False) -> DataFrame:
    """Run the steps of both deployed projects in dependency order, all or those with changed inputs."""
    reports = []
    for project in (SHOP_PROJECT, FLOWER_PROJECT):
        parameters = params(spark, data_dir, project)
        functions = step_functions(project_root(root, project), parameters)
        rep = run_project(spark, root, project, functions, parameters, only_changed)
        reports.append(rep.withColumn("project", F.lit(project)))
    out = reports[0].unionByName(reports[1])
    return out.select("project", "node_name", "level", "output_name", "status", "detail", "n_rows")


def run_project_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy both projects and run all their steps in dependency order, storing every output."""
    root = fresh_dir(spark, "run")
    deploy_projects(spark, data_dir, root)
    return run_deployed(spark, data_dir, root)


def run_before_new_prices(spark: SparkSession, data_dir: str, root: str) -> None:
    """Deploy and run both projects with the price lists that had arrived by the last run's cutoff."""
    deploy_projects(spark, data_dir, root)
    ingest(spark, project_catalog(spark, data_dir), ["price_lists"], raw_sources(spark, data_dir), project_root(root, SHOP_PROJECT), until=LAST_RUN_CUTOFF)
    run_deployed(spark, data_dir, root)


def take_in_new_prices(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Add the later price lists and rerun the steps that depend on them; one row per step."""
    catalog, sources = project_catalog(spark, data_dir), raw_sources(spark, data_dir)
    ingest_new_deliveries(spark, catalog, ["price_lists"], sources, project_root(root, SHOP_PROJECT), since=LAST_RUN_CUTOFF)
    report = run_deployed(spark, data_dir, root, only_changed=True)
    return report.groupBy("project", "node_name").agg(F.bool_or(F.col("status") != "unchanged").alias("reran"))


def rerun_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both projects, let new price lists arrive, and tell which steps had to run again."""
    root = fresh_dir(spark, "rerun")
    run_before_new_prices(spark, data_dir, root)
    return take_in_new_prices(spark, data_dir, root)


def step_without_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop project's output-less audit step over its stored inputs; return the audit it wrote."""
    root = fresh_dir(spark, "audit")
    flow = table(spark, data_dir, "flow_nodes").where(
        (F.col("project") == SHOP_PROJECT) & (F.col("pipeline") == "__default__") & (F.trim("func_name") == "audit_log")
    )
    node = flow.first()
    inputs = list(node.inputs)
    raw = [i for i in inputs if i in RAW_ENTRIES]
    if raw:
        ingest(spark, project_catalog(spark, data_dir), raw, raw_sources(spark, data_dir), root)
    for i in inputs:
        if i not in raw:
            tbl.provision(spark, f"{root}/{i}")
    func = step_functions(root)[node.func_name.strip()]
    stored = run_step(spark, root, func, inputs, [], params(spark, data_dir, SHOP_PROJECT))
    if stored:
        raise ValueError("a step without outputs stored something")
    audit = tbl.read_raw(spark, f"{root}/{AUDIT_TABLE}")
    names = spark.createDataFrame(list(enumerate(inputs)), "input_index int, input_name string")
    return audit.join(names, "input_index").select(F.lit(node.node_name).alias("node_name"), "input_name", "n_rows")
