"""Deploying a project onto storage, running its steps, and resetting it.

Deployment provisions every dataset of a project as an empty stored table
(or folder), writes one runnable job spec per step (with its dependency
level), records zones for the outputs of zone pipelines, and optionally
ingests the raw inputs found in the catalog. Running the project executes
the job specs level by level with ``run_step``, all of them or only those
whose inputs have changed since they last ran. Resetting removes what a
deployment made, sparing excluded names.

A project is small configuration (tens of steps); its datasets' rows never
pass through the driver.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestage.operators import storage
from tablestage.operators import tables as tbl
from tablestage.operators.parallel import run_all
from tablestage.operators.steps import BindingError, bind_inputs, input_kind, run_step
from tablestage.plans.project import FOLDER_DATASETS, ZONE_PIPELINES, project_datasets, project_zones, step_run_order, steps
from tablestage.sources.ingest import IngestSources, ingest

log = logging.getLogger(__name__)
JOBS_TABLE = "_jobs"
RUNS_FOLDER = "_runs"
ZONES_TABLE = "_zones"


def project_root(root: str, project: str) -> str:
    return f"{root.rstrip('/')}/{project}"


def deploy(
    spark: SparkSession,
    flow: DataFrame,
    catalog_df: DataFrame,
    catalog: dict[str, dict[str, Any]],
    sources: IngestSources,
    root: str,
    ingestable: list[str],
    folders: list[str] = FOLDER_DATASETS,
    zones: list[str] = ZONE_PIPELINES,
    load_raw: bool = True,
) -> DataFrame:
    """Deploy every project of ``flow`` under ``root``; one result row per (project, dataset).

    Repeating a deployment leaves the same state: every object is rewritten.
    """
    ds = project_datasets(flow, catalog_df, folders)
    zn = project_zones(flow, zones).select("project", "dataset", "zone")
    info = ds.join(zn, ["project", "dataset"], "left").collect()
    order = step_run_order(flow)
    jobs = steps(flow).dropDuplicates(["project", "node_name"]).join(order.select("project", "node_name", "level"), ["project", "node_name"])

    def deploy_one(project: str) -> list[tuple]:
        proot = project_root(root, project)
        tbl.write_table(jobs.where(F.col("project") == project), f"{proot}/{JOBS_TABLE}")
        tbl.write_table(zn.where((F.col("project") == project) & F.col("zone").isNotNull()), f"{proot}/{ZONES_TABLE}")
        rows = [r for r in info if r.project == project]
        to_load = [r.dataset for r in rows if load_raw and r.raw_input and r.dataset in ingestable]
        loaded = {}
        if to_load:
            m = ingest(spark, catalog, to_load, sources, proot)
            loaded = {r.entry_name: r.n_rows for r in m.collect()}
        out = []
        for r in rows:
            path = f"{proot}/{r.dataset}"
            if r.dataset not in loaded:
                tbl.provision(spark, path, kind="folder" if r.storage == "folder" else "table")
            storage.mark_created(path)
            out.append((project, r.dataset, r.raw_input, r.storage, r.zone, r.dataset in loaded, int(loaded.get(r.dataset, 0))))
        return out

    # Projects share nothing under the root, so their writes and loads run as concurrent Spark jobs.
    projects = sorted({r.project for r in info})
    result = [row for rows in run_all([lambda p=p: deploy_one(p) for p in projects]) for row in rows]
    return spark.createDataFrame(
        result, "project string, dataset string, raw_input boolean, storage string, zone string, loaded boolean, n_rows bigint"
    )


def clear(spark: SparkSession, root: str, deployed: list[tuple[str, str, str]], zone_names: dict[str, list[str]],
          excluded: list[str]) -> DataFrame:
    """Remove deployed tables, folders and zones, sparing names in ``excluded``.

    ``deployed`` lists (project, dataset, storage) and ``zone_names`` the
    zones per project. Returns one row per object with the action taken and,
    for kept tables, their row count. Removing an absent object is a no-op,
    so a second reset gives the same result.
    """
    out = []
    for project, dataset, kind in deployed:
        path = f"{project_root(root, project)}/{dataset}"
        if dataset in excluded:
            rec = tbl.read_record(spark, path)
            n = None if rec is None or kind != "table" else tbl.read_raw(spark, path).count()
            out.append((project, dataset, kind, "kept", n))
        else:
            if storage.exists(spark, path):
                storage.remove_created(spark, path)
            out.append((project, dataset, kind, "removed", None))
    for project, names in zone_names.items():
        zpath = f"{project_root(root, project)}/{ZONES_TABLE}"
        keep = [z for z in names if z in excluded]
        if tbl.read_record(spark, zpath) is not None:
            zones = tbl.read_raw(spark, zpath)
            tbl.write_table(zones.where(F.col("zone").isin(keep)), zpath, replace_self=True)
        for z in names:
            out.append((project, z, "zone", "kept" if z in excluded else "removed", None))
    return spark.createDataFrame(out, "project string, name string, object_kind string, action string, n_rows_after bigint")


def _versions(spark: SparkSession, proot: str, names: Sequence[str]) -> dict[str, str | None]:
    """The current version of each stored table, None where there is none."""
    records = {name: tbl.read_record(spark, f"{proot}/{name}") for name in names}
    return {name: rec and rec.version for name, rec in records.items()}


def _run_path(proot: str, node_name: str) -> str:
    return f"{proot}/{RUNS_FOLDER}/{quote(node_name, safe='')}.json"


def _inputs_now(spark: SparkSession, proot: str, inputs: Sequence[str], params: dict[str, Any]) -> dict[str, Any]:
    """What a step would read now: versions of its tables and values of its parameters."""
    tables = [i for i in inputs if input_kind(i) == "dataset"]
    bound = bind_inputs([i for i in inputs if i not in tables], {}, params, lenient_params=True)
    return {"tables": _versions(spark, proot, tables), "params": json.loads(json.dumps(bound, sort_keys=True, default=str))}


def is_current(spark: SparkSession, proot: str, node_name: str, inputs: Sequence[str], params: dict[str, Any]) -> bool:
    """Whether a step's last run read just what it would read now and its outputs are still those it stored."""
    text = storage.read_small_text(spark, _run_path(proot, node_name))
    if text is None:
        return False
    run = json.loads(text)
    return run["inputs"] == _inputs_now(spark, proot, inputs, params) and run["outputs"] == _versions(spark, proot, list(run["outputs"]))


def run_project(
    spark: SparkSession,
    root: str,
    project: str,
    functions: Mapping[str, Callable],
    params: dict[str, Any],
    only_changed: bool = False,
) -> DataFrame:
    """Run a deployed project's job specs level by level; one row per step and stored output.

    A step whose function or inputs cannot be bound fails alone and its
    downstream steps are skipped; the report says which and why. Every run
    leaves a note of the table versions and parameters it read. With
    ``only_changed``, steps that would read the same again are reported as
    ``unchanged`` and their outputs stay as they are; a changed table thus
    reruns the steps that read it and, through their new outputs, all that
    depend on them. A step that stopped midway has no note and runs again.
    """
    proot = project_root(root, project)
    jobs = tbl.read_raw(spark, f"{proot}/{JOBS_TABLE}").collect()
    failed_outputs: set[str] = set()
    report = []

    def run_one(job, func):
        real_outputs = [o for o in job.outputs if not o.endswith("_dummy_output")]
        try:
            # Noted before the tables are read: one that changes meanwhile makes the step run again next time.
            inputs = _inputs_now(spark, proot, job.inputs, params)
            stored = run_step(spark, proot, func, list(job.inputs), real_outputs, params, lenient_params=True)
            note = {"inputs": inputs, "outputs": _versions(spark, proot, real_outputs)}
            storage.write_small_text(spark, _run_path(proot, job.node_name), json.dumps(note))
            return stored, None
        except (BindingError, tbl.TableError, KeyError, ValueError) as exc:
            return None, str(exc)

    for job in sorted([j for j in jobs if j.level is None], key=lambda j: j.node_name):
        failed_outputs.update(job.outputs)
        report.append((job.node_name, job.level, None, "skipped", "an upstream step did not run", None))
    # Steps of one level depend only on earlier levels, so they are submitted together and their
    # Spark jobs share the cluster; a level starts once the previous one has finished.
    for level in sorted({j.level for j in jobs if j.level is not None}):
        runnable = []
        for job in sorted([j for j in jobs if j.level == level], key=lambda j: j.node_name):
            if any(i in failed_outputs for i in job.inputs):
                failed_outputs.update(job.outputs)
                report.append((job.node_name, job.level, None, "skipped", "an upstream step did not run", None))
                continue
            func = functions.get(job.func)
            if func is None:
                failed_outputs.update(job.outputs)
                report.append((job.node_name, job.level, None, "failed", f"no function {job.func!r}", None))
                continue
            if only_changed and is_current(spark, proot, job.node_name, job.inputs, params):
                report.append((job.node_name, job.level, None, "unchanged", "same inputs as before", None))
                continue
            runnable.append((job, func))
        outcomes = run_all([lambda job=job, func=func: run_one(job, func) for job, func in runnable])
        for (job, _), (stored, error) in zip(runnable, outcomes):
            if error is not None:
                failed_outputs.update(job.outputs)
                report.append((job.node_name, job.level, None, "failed", error, None))
                continue
            if not stored:
                report.append((job.node_name, job.level, None, "ok", "no outputs", None))
            for name, kind, n in stored:
                report.append((job.node_name, job.level, name, "ok", kind, n))
    return spark.createDataFrame(
        report, "node_name string, level int, output_name string, status string, detail string, n_rows bigint"
    )
