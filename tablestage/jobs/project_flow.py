"""Jobs over the example projects' flow, catalog and parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablestage.jobs.common import table
from tablestage.plans import project as plan


def project_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset the projects' steps read or write, with raw-input flag and storage kind."""
    return plan.project_datasets(table(spark, data_dir, "flow_nodes"), table(spark, data_dir, "catalog_entries"))


def project_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone of every dataset written by a step of a zone pipeline."""
    return plan.project_zones(table(spark, data_dir, "flow_nodes"))


def step_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency levels of the projects' steps."""
    return plan.step_run_order(table(spark, data_dir, "flow_nodes"))


def step_param_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each step input binds to a table, one parameter or all parameters."""
    return plan.step_param_binding(
        table(spark, data_dir, "flow_nodes"), table(spark, data_dir, "step_params"), table(spark, data_dir, "catalog_entries")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_STEPS_SQL = """
steps AS (
  SELECT DISTINCT project, node_name, trim(func_name) AS func, inputs,
         CASE WHEN len(outputs) = 0 THEN [trim(func_name) || '_dummy_output'] ELSE outputs END AS outputs
  FROM flow_nodes WHERE pipeline = '__default__'
),
reads AS (SELECT DISTINCT project, node_name, unnest(inputs) AS dataset FROM steps),
r AS (SELECT * FROM reads WHERE dataset <> 'parameters' AND dataset NOT LIKE '%params:%'),
w AS (SELECT DISTINCT project, node_name, unnest(outputs) AS dataset FROM steps)
"""

PROJECT_DATASETS_SQL = f"""
WITH {_STEPS_SQL},
ds AS (SELECT project, dataset FROM r UNION SELECT project, dataset FROM w)
SELECT ds.project, ds.dataset,
  (SELECT count(*) FROM r WHERE r.project = ds.project AND r.dataset = ds.dataset) > 0
  AND (SELECT count(*) FROM w WHERE w.project = ds.project AND w.dataset = ds.dataset) = 0 AS raw_input,
  CASE WHEN ds.dataset IN ('example_model', 'example_predictions') THEN 'folder' ELSE 'table' END AS storage,
  EXISTS (SELECT 1 FROM catalog_entries c WHERE c.project = ds.project AND c.entry_name = ds.dataset) AS in_catalog,
  (SELECT count(*) FROM r WHERE r.project = ds.project AND r.dataset = ds.dataset)::BIGINT AS n_readers,
  (SELECT count(*) FROM w WHERE w.project = ds.project AND w.dataset = ds.dataset)::BIGINT AS n_writers
FROM ds
"""
