"""Rerunning only the steps whose inputs have changed."""

from compare import data_dir, diff, rows_of_spark
from tablestage.jobs import project_run
from tablestage.jobs.common import FLOWER_PROJECT, SHOP_PROJECT
from tablestage.operators import tables as tbl
from tablestage.operators.storage import fresh_dir
from tablestage.plans.deploy import project_root

OUTPUTS = {
    SHOP_PROJECT: ["receipts_primary", "priced_receipts", "store_day_totals", "budget_gap", "store_features", "meter_int"],
    FLOWER_PROJECT: ["example_model", "tuned_model", "species_sheets"],
}


def stored(spark, root):
    return {(p, o): tbl.read_record(spark, f"{project_root(root, p)}/{o}").version for p, names in OUTPUTS.items() for o in names}


def test_new_prices_rerun_only_what_depends_on_them(spark):
    source, root = data_dir("sf0.01"), fresh_dir(spark, "rerun")
    project_run.run_before_new_prices(spark, source, root)
    before = stored(spark, root)
    reran = {(r.project, r.node_name) for r in project_run.take_in_new_prices(spark, source, root).collect() if r.reran}
    assert reran == {(SHOP_PROJECT, n) for n in ("attach_prices", "store_day", "budget_vs_actual", "store_features", "audit_log")}
    after = stored(spark, root)
    assert {key[1] for key in before if before[key] != after[key]} == {"priced_receipts", "store_day_totals", "budget_gap", "store_features"}

    again = project_run.run_deployed(spark, source, root, only_changed=True)
    assert {r.status for r in again.collect()} == {"unchanged"} and stored(spark, root) == after

    whole = fresh_dir(spark, "whole")
    project_run.deploy_projects(spark, source, whole)
    report = {r.node_name: r for r in project_run.run_deployed(spark, source, whole).collect()}
    assert {r.status for r in report.values()} == {"ok"} and report["tune"].n_rows == 15
    for project, names in OUTPUTS.items():
        for name in names:
            got, want = (tbl.read_raw(spark, f"{project_root(r, project)}/{name}") for r in (root, whole))
            assert diff(rows_of_spark(got), rows_of_spark(want.select(got.columns))) == "", name
