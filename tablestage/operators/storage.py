"""Paths for stored tables: the shared work folder, fresh run folders, and removal.

Stored tables must live on storage every executor can reach. The work folder
is therefore the one the cluster names in ``spark.checkpoint.dir``; only when
that setting is absent (a local session, as in tests) is a private temporary
folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# Paths created by this process; only these may ever be removed by the library.
_CREATED: set[str] = set()


def _norm(path: str) -> str:
    return path.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage that every executor can reach")
        root = tempfile.mkdtemp(prefix="tablestage-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return _norm(root)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root; recorded as created by this process."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    mark_created(path)
    return path


@contextmanager
def kept(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows of ``df`` stored in a folder under the work root until the block ends, so several jobs don't each compute them."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_created(spark, path)


def mark_created(path: str) -> None:
    _CREATED.add(_norm(path))


def created_here(path: str) -> bool:
    p = _norm(path)
    return any(p == c or p.startswith(c + "/") for c in _CREATED)


def _is_local(path: str) -> bool:
    scheme = urlparse(path).scheme
    return scheme in ("", "file")


def _local(path: str) -> str:
    return urlparse(path).path if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    if _is_local(path):
        return os.path.exists(_local(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a table record) atomically: a temporary file renamed into place."""
    tmp = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
    if _is_local(path):
        os.makedirs(os.path.dirname(_local(path)) or ".", exist_ok=True)
        with open(_local(tmp), "w", encoding="utf-8") as fh:
            fh.write(text)
        os.replace(_local(tmp), _local(path))
        return
    htmp, fs = _fs(spark, tmp)
    out = fs.create(htmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    _replace_file(spark, tmp, path)


def _replace_file(spark: SparkSession, tmp: str, path: str) -> None:
    """Rename ``tmp`` over ``path`` in one step of the file system, so readers find the old text or the new one."""
    sc = spark.sparkContext
    names = sc._jvm.org.apache.hadoop.fs
    option = getattr(names, "Options$Rename")
    options = sc._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    source, target = names.Path(tmp), names.Path(path)
    names.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration()).rename(source, target, options)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly below ``path``."""
    if _is_local(path):
        return [entry.name for entry in os.scandir(_local(path)) if entry.is_dir()]
    hpath, fs = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    if _is_local(path):
        try:
            with open(_local(path), encoding="utf-8") as fh:
                return fh.read()
        except FileNotFoundError:
            return None
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def remove_created(spark: SparkSession, path: str) -> bool:
    """Remove a folder, but only one this process created; returns whether it was removed."""
    if not created_here(path):
        raise PermissionError(f"refusing to remove {path!r}: it was not created by this run")
    if _is_local(path):
        if os.path.exists(_local(path)):
            shutil.rmtree(_local(path))
            return True
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(hpath, True))
