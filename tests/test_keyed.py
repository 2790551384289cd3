"""Tables whose versions share partition folders, and tables that newer rows are merged into."""

import os
import random

import pytest

from tablestage.operators import keyed
from tablestage.operators import storage
from tablestage.operators import tables as tbl
from tablestage.operators.storage import fresh_dir

SCHEMA = "id bigint, line int, note string, at bigint"


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.startswith("part-")}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_partition_overwrite_leaves_other_files_alone(spark):
    path = fresh_dir(spark, "days")
    stored = [(i, day) for i, day in enumerate(["a b", "50%", "x=/y", None, "é", "plain", "a b"])]
    tbl.write_table(spark.createDataFrame(stored, "id int, day string"), path, partition_by=["day"])
    some = spark.createDataFrame([("50%",), (None,), ("absent",)], "day string")
    assert rows(tbl.read_partitions(spark, path, some)) == [(1, "50%"), (3, None)]
    before = files(path)
    gone = spark.createDataFrame([("50%",), (None,)], "day string")
    rec = tbl.overwrite_partitions(spark.createDataFrame([(9, "x=/y"), (10, "new")], "id int, day string"), path, touched=gone)
    expected = [(0, "a b"), (4, "é"), (5, "plain"), (6, "a b"), (9, "x=/y"), (10, "new")]
    assert rows(tbl.read_raw(spark, path)) == sorted(expected, key=str) and rec.n_rows == 6
    assert len(before - files(path)) == 3 and len(files(path) - before) == 2


def test_a_stopped_overwrite_leaves_the_old_rows(spark, monkeypatch):
    path = fresh_dir(spark, "days")
    old = spark.createDataFrame([(1, "a"), (2, "b")], "id int, day string")
    tbl.write_table(old, path, partition_by=["day"])

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(storage, "write_small_text", stop)
    with pytest.raises(InterruptedError):
        tbl.overwrite_partitions(spark.createDataFrame([(3, "a")], "id int, day string"), path)
    assert rows(tbl.read_raw(spark, path)) == rows(old)


def test_merges_match_a_plain_version(spark):
    rng = random.Random(5)
    path = fresh_dir(spark, "keyed")
    versions = [[(rng.randrange(60), rng.randrange(2), rng.choice(["x", None]), t * 100 + i) for i in range(50)] for t in range(5)]
    keyed.write_keyed(spark.createDataFrame(versions[0], SCHEMA), path, ["id", "line"], "at", buckets=4)
    current = {r[:2]: r for r in versions[0]}
    for new in versions[1:]:
        before = files(path)
        latest = {r[:2]: r for r in new}
        expected = (len(latest.keys() - current.keys()), len(latest.keys() & current.keys()))
        # Older versions of known keys arrive late and change nothing.
        late = [(*k, "late", -1) for k in list(current)[:9] if k not in latest]
        assert keyed.merge(spark.createDataFrame(new + late, SCHEMA), path) == expected
        current |= latest
        assert before <= files(path)
        assert keyed.merge(spark.createDataFrame(new, SCHEMA), path) == (0, 0)
        assert rows(tbl.read_raw(spark, path)) == sorted(current.values(), key=str)
        assert tbl.read_record(spark, path).n_rows == len(current)
    assert keyed.compact(spark, path, max_additions=1) == 4
    assert rows(keyed.read_keyed(spark, path)) == sorted(current.values(), key=str)
    assert len({f.rsplit("/", 1)[1] for f in tbl.read_record(spark, path).folders}) == len(tbl.read_record(spark, path).folders)
    tbl.convert_format(spark, path, f"{path}-orc", "orc")
    assert rows(tbl.read_raw(spark, f"{path}-orc")) == sorted(current.values(), key=str)


def test_all_rows_of_a_key_are_replaced_together(spark):
    schema = "name string, line int, note string"
    path = fresh_dir(spark, "groups")
    current = {f"f{i}": [(f"f{i}", n, "old") for n in range(3)] for i in range(20)}
    keyed.write_groups(spark.createDataFrame(sum(current.values(), []), schema), path, ["name"], buckets=8)
    new = {"f3": [("f3", 0, "new"), ("f3", 0, "new")], "f4": [], "g": [("g", 1, None)]}
    before = files(path)
    for _ in range(2):
        df, keys = spark.createDataFrame(sum(new.values(), []), schema), spark.createDataFrame([(k,) for k in new], "name string")
        rec = keyed.replace_groups(df, keys, path)
        expected = sum((current | new).values(), [])
        assert rows(tbl.read_raw(spark, path)) == sorted(expected, key=str) and rec.n_rows == len(expected)
    assert len(before & files(path)) >= len(before) - 3
    keyed.replace_groups(df.where("false"), spark.createDataFrame([("absent",)], "name string"), path)
    assert tbl.migrate_format(spark, path, "orc")[:3] == (len(expected), len(expected), True)
    assert rows(tbl.read_raw(spark, path)) == sorted(expected, key=str)


def test_a_record_is_replaced_in_one_step_on_other_file_systems(spark, tmp_path):
    for text in ("old", "new"):
        (tmp_path / "record.tmp").write_text(text)
        storage._replace_file(spark, f"file://{tmp_path}/record.tmp", f"file://{tmp_path}/record")
        assert (tmp_path / "record").read_text() == text
