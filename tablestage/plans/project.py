"""A project's flow as tables: its datasets, step order, zones and parameter bindings.

The flow (``flow_nodes``: one row per step and pipeline, with input and
output names) is analysed with DataFrame operations, so the same code serves
a handful of steps or a generated flow of thousands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablestage.functions.parsing import strip_ws
from tablestage.operators.storage import work_root

DEFAULT_PIPELINE = "__default__"
# Datasets kept as folders of objects rather than tables in the example projects.
FOLDER_DATASETS = ["example_model", "example_predictions"]
# Pipelines whose outputs are grouped into a zone of the same name.
ZONE_PIPELINES = ["de", "ds", "int", "primary", "master", "reporting"]
DUMMY_SUFFIX = "_dummy_output"


def is_param(name: Column) -> Column:
    """An input is a parameter when it is 'parameters' or contains 'params:'."""
    return (name == "parameters") | name.contains("params:")


def steps(flow: DataFrame, pipeline: str | None = DEFAULT_PIPELINE) -> DataFrame:
    """Steps of a pipeline: func trimmed, outputs (or one dummy output when none are declared)."""
    df = flow if pipeline is None else flow.where(F.col("pipeline") == pipeline)
    func = strip_ws("func_name")
    outs = F.when(F.size("outputs") == 0, F.array(F.concat(func, F.lit(DUMMY_SUFFIX)))).otherwise(F.col("outputs"))
    return df.select("project", "pipeline", "node_name", func.alias("func"), "inputs", outs.alias("outputs"))


def step_reads(st: DataFrame) -> DataFrame:
    """(project, node_name, dataset) for every distinct non-parameter input."""
    r = st.select("project", "node_name", F.explode(F.array_distinct("inputs")).alias("dataset"))
    return r.where(~is_param(F.col("dataset")))


def step_writes(st: DataFrame) -> DataFrame:
    return st.select("project", "node_name", F.explode(F.array_distinct("outputs")).alias("dataset"))


def project_datasets(flow: DataFrame, catalog: DataFrame, folders: list[str] = FOLDER_DATASETS) -> DataFrame:
    """Every dataset a project's steps read or write, whether it is a raw input, and how it is stored."""
    st = steps(flow).dropDuplicates(["project", "node_name"])
    reads = step_reads(st).groupBy("project", "dataset").agg(F.count(F.lit(1)).alias("n_readers"))
    writes = step_writes(st).groupBy("project", "dataset").agg(F.count(F.lit(1)).alias("n_writers"))
    ds = reads.join(writes, ["project", "dataset"], "full")
    cat = catalog.select("project", F.col("entry_name").alias("dataset"), F.lit(True).alias("in_cat")).distinct()
    out = ds.join(cat, ["project", "dataset"], "left")
    n_r, n_w = F.coalesce("n_readers", F.lit(0)), F.coalesce("n_writers", F.lit(0))
    return out.select(
        "project",
        "dataset",
        ((n_r > 0) & (n_w == 0)).alias("raw_input"),
        F.when(F.col("dataset").isin(folders), "folder").otherwise("table").alias("storage"),
        F.coalesce("in_cat", F.lit(False)).alias("in_catalog"),
        n_r.cast("bigint").alias("n_readers"),
        n_w.cast("bigint").alias("n_writers"),
    )


def project_zones(flow: DataFrame, zones: list[str] = ZONE_PIPELINES) -> DataFrame:
    """Each dataset written by a step of a zone pipeline, with its candidate zones and the chosen one."""
    st = steps(flow, pipeline=None).where(F.col("pipeline").isin(zones))
    w = st.select("project", "pipeline", F.explode("outputs").alias("dataset"))
    g = w.groupBy("project", "dataset").agg(F.array_sort(F.collect_set("pipeline")).alias("candidates"))
    return g.select("project", "dataset", "candidates", F.element_at("candidates", -1).alias("zone"))


def step_edges(flow: DataFrame) -> DataFrame:
    """(project, node_name, upstream): other steps writing one of a step's dataset inputs."""
    st = steps(flow).dropDuplicates(["project", "node_name"])
    reads = step_reads(st)
    writes = step_writes(st).withColumnRenamed("node_name", "upstream")
    e = reads.join(writes, ["project", "dataset"]).where(F.col("upstream") != F.col("node_name"))
    return e.select("project", "node_name", "upstream").distinct()


def step_run_order(flow: DataFrame) -> DataFrame:
    """Each step's level: 0 without upstream steps, else one more than its deepest upstream step.

    Levels are assigned round by round with joins until every step has one
    or a round adds none; a step on a cycle, or downstream of one, never
    resolves and keeps a null level. The number of rounds is the depth of
    the flow.
    """
    st = steps(flow).dropDuplicates(["project", "node_name"]).select("project", "node_name", "func")
    edges = step_edges(flow)
    n_up = edges.groupBy("project", "node_name").agg(F.count(F.lit(1)).alias("n_upstream"))
    base = st.join(n_up, ["project", "node_name"], "left").select(
        "project", "node_name", "func", F.coalesce("n_upstream", F.lit(0)).cast("int").alias("n_upstream")
    )
    work_root(flow.sparkSession)
    # Each round's levels are checkpointed to the shared checkpoint folder, which keeps the plan short.
    base = base.checkpoint()
    levels = base.where(F.col("n_upstream") == 0).select("project", "node_name", F.lit(0).alias("level")).checkpoint()
    known = levels.count()
    total = base.count()
    while known < total:
        lv = levels.withColumnRenamed("node_name", "upstream").withColumnRenamed("level", "up_level")
        resolved = edges.join(lv, ["project", "upstream"]).groupBy("project", "node_name").agg(
            F.count(F.lit(1)).alias("n_known"), F.max("up_level").alias("max_up")
        )
        new = (
            base.join(resolved, ["project", "node_name"])
            .where(F.col("n_known") == F.col("n_upstream"))
            .select("project", "node_name", (F.col("max_up") + 1).alias("level"))
        )
        levels = levels.unionByName(new.join(levels, ["project", "node_name"], "left_anti")).checkpoint()
        n = levels.count()
        if n == known:
            break
        known = n
    out = base.join(levels, ["project", "node_name"], "left")
    return out.select("project", "node_name", "func", F.col("level").cast("int"), "n_upstream")


def step_param_binding(flow: DataFrame, params: DataFrame, catalog: DataFrame) -> DataFrame:
    """How every input of every step binds: all parameters, one parameter, or a dataset; and whether it resolves."""
    st = steps(flow, pipeline=None)
    inputs = st.select("project", "node_name", F.explode("inputs").alias("input")).distinct()
    kind = F.when(F.col("input") == "parameters", "all_params").when(F.col("input").contains("params:"), "param").otherwise("dataset")
    key = F.when(F.col("input").startswith("params:"), F.regexp_replace("input", "^params:", ""))
    inp = inputs.select("project", "node_name", "input", kind.alias("kind"), key.alias("param_key"))
    p = params.select("project", "param_key", "value_json", F.lit(True).alias("has_key"))
    outs = step_writes(st).select("project", F.col("node_name").alias("writer"), F.col("dataset").alias("input"))
    written = inp.join(outs, ["project", "input"]).where(F.col("writer") != F.col("node_name")).select(
        "project", "node_name", "input", F.lit(True).alias("is_written")
    ).distinct()
    cat = catalog.select("project", F.col("entry_name").alias("input"), F.lit(True).alias("in_cat")).distinct()
    out = inp.join(p, ["project", "param_key"], "left").join(written, ["project", "node_name", "input"], "left").join(
        cat, ["project", "input"], "left"
    )
    resolved = (
        F.when(F.col("kind") == "all_params", True)
        .when(F.col("kind") == "param", F.coalesce("has_key", F.lit(False)))
        .otherwise(F.coalesce("in_cat", F.lit(False)) | F.coalesce("is_written", F.lit(False)))
    )
    return out.select(
        "project", "node_name", "input", "kind",
        F.when(F.col("kind") == "param", F.col("value_json")).alias("value_json"), resolved.alias("resolved"),
    )
