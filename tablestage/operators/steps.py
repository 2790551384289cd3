"""Steps: user table functions bound to named inputs, parameters and outputs.

A step is a plain Python function from DataFrames (and parameter values) to
DataFrames. ``apply_step`` binds its inputs by name and returns its outputs
lazily; ``run_step`` reads the inputs from stored tables and stores every
output. ``map_pandas`` and ``map_sheets`` run pandas functions on executors,
batch by batch or sheet by sheet.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablestage.functions.codecs import q
from tablestage.operators import tables as tbl
from tablestage.operators.sheets import SHEET_KEY, sheet_key_text, stack_sheets
from tablestage.operators.shipping import ship_package

ALL_PARAMS = "parameters"
PARAM_PREFIX = "params:"


class BindingError(KeyError):
    """An input of a step could not be bound."""


def input_kind(name: str) -> str:
    """'all_params' for 'parameters', 'param' for a name containing 'params:', else 'dataset'."""
    if name == ALL_PARAMS:
        return "all_params"
    if PARAM_PREFIX in name:
        return "param"
    return "dataset"


def param_key(name: str, lenient: bool = False) -> str | None:
    """The parameter key an input names: the text after a leading 'params:'.

    With ``lenient`` the text after the last 'params:' anywhere is used, so an
    input such as 'my_params:lr' names the key 'lr'.
    """
    if name.startswith(PARAM_PREFIX):
        return name[len(PARAM_PREFIX):]
    if lenient and PARAM_PREFIX in name:
        return name.rsplit(PARAM_PREFIX, 1)[1]
    return None


def load_params(step_params: DataFrame, project: str) -> dict[str, Any]:
    """A project's parameters: ``value_json`` parsed as JSON, a null value being None.

    Parameters are a small configuration table, so they are read to the driver.
    """
    rows = step_params.where(F.col("project") == project).select("param_key", "value_json").collect()
    return {r.param_key: (None if r.value_json is None else json.loads(r.value_json)) for r in rows}


def bind_inputs(
    inputs: Sequence[str],
    tables: Mapping[str, Any],
    params: Mapping[str, Any] | None = None,
    lenient_params: bool = False,
) -> dict[str, Any]:
    """Map every input name to a table, one parameter value, or all parameters."""
    params = dict(params or {})
    bound: dict[str, Any] = {}
    for name in inputs:
        kind = input_kind(name)
        if kind == "all_params":
            bound[name] = params
        elif kind == "param":
            key = param_key(name, lenient_params)
            if key is None or key not in params:
                raise BindingError(f"input {name!r} names no known parameter")
            bound[name] = params[key]
        else:
            if name not in tables:
                raise BindingError(f"input {name!r} is neither a parameter nor a known table")
            bound[name] = tables[name]
    return bound


def apply_step(
    func: Callable[..., Any],
    inputs: Sequence[str],
    outputs: Sequence[str],
    tables: Mapping[str, Any],
    params: Mapping[str, Any] | None = None,
    lenient_params: bool = False,
) -> dict[str, Any]:
    """Call ``func`` with its bound inputs in order and name its results.

    The function returns one value per output (a single value, a tuple or a
    dict keyed by output name). Zero outputs are allowed: the function then
    runs for its side effects and an empty dict is returned. Nothing is stored.
    """
    bound = bind_inputs(inputs, tables, params, lenient_params)
    result = func(*[bound[n] for n in inputs])
    if not outputs:
        return {}
    if isinstance(result, Mapping):
        missing = [o for o in outputs if o not in result]
        if missing:
            raise BindingError(f"step did not return outputs {missing}")
        return {o: result[o] for o in outputs}
    if len(outputs) == 1:
        return {outputs[0]: result}
    if not isinstance(result, (tuple, list)) or len(result) != len(outputs):
        raise BindingError(f"step must return {len(outputs)} values")
    return dict(zip(outputs, result))


def run_step(
    spark: SparkSession,
    root: str,
    func: Callable[..., Any],
    inputs: Sequence[str],
    outputs: Sequence[str],
    params: Mapping[str, Any] | None = None,
    format: str = "parquet",
    extra_tables: Mapping[str, DataFrame] | None = None,
    lenient_params: bool = False,
) -> list[tuple[str, str, int]]:
    """Read stored inputs under ``root``, apply the step, and store every output.

    Sheet-set inputs are read in their recorded shape (text nulls as 'nan').
    A DataFrame output with a ``sheet_idx`` column that the step marks via
    ``sheet_outputs`` is stored as a sheet set; a mapping of DataFrames is
    stacked into one. Returns ``(output_name, kind, n_rows)`` per output.
    """
    tables: dict[str, Any] = dict(extra_tables or {})
    for name in inputs:
        if input_kind(name) == "dataset" and name not in tables:
            tables[name] = tbl.read_table(spark, f"{root}/{name}")
    outs = apply_step(func, inputs, outputs, tables, params, lenient_params)
    sheet_outputs = set(getattr(func, "sheet_outputs", ()))
    report = []
    for name in outputs:
        value = outs[name]
        kind = "table"
        if isinstance(value, Mapping):
            value, kind = stack_sheets(value), "sheets"
        elif name in sheet_outputs:
            kind = "sheets"
        rec = tbl.write_table(value, f"{root}/{name}", format=format, kind=kind)
        report.append((name, kind, rec.n_rows))
    return report


def sheet_outputs(*names: str) -> Callable[[Callable], Callable]:
    """Mark which outputs of a step are sheet sets (DataFrames tagged by ``sheet_idx``)."""

    def mark(func: Callable) -> Callable:
        func.sheet_outputs = tuple(names)
        return func

    return mark


def map_pandas(df: DataFrame, func: Callable, schema: T.StructType | str, params: Any = None) -> DataFrame:
    """Apply a row-local pandas function to every Arrow batch of ``df`` on the executors.

    ``func(pdf)`` or ``func(pdf, params)`` returns a pandas DataFrame in
    ``schema``. Batches are arbitrary slices of rows, so the function must not
    depend on how rows are grouped.
    """

    def run(batches):
        for pdf in batches:
            yield func(pdf) if params is None else func(pdf, params)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def map_sheets(
    df: DataFrame,
    func: Callable,
    schema: T.StructType | str,
    key: str = SHEET_KEY,
    params: Any = None,
    null_token: str = "nan",
) -> DataFrame:
    """Apply a pandas function to each sheet of a sheet set, one whole sheet per call.

    The key column is passed as text (a null key as ``null_token``). Sheets are
    processed in parallel; each sheet must fit in one worker's memory.
    """
    keyed = df.withColumn(key, sheet_key_text(df, key, null_token))

    def run(pdf):
        return func(pdf) if params is None else func(pdf, params)

    ship_package(df.sparkSession)
    return keyed.groupBy(q(key)).applyInPandas(run, schema)


#: Sheets whose states one task keeps before it passes them on.
STATES_PER_TASK = 1000


def fold_sheets(
    df: DataFrame,
    partial: Callable,
    merge: Callable,
    finish: Callable,
    state_schema: str,
    schema: str,
    key: str = SHEET_KEY,
    null_token: str = "nan",
) -> DataFrame:
    """Apply a function to each whole sheet of a sheet set, however large the sheets are.

    The function comes in three pandas steps. ``partial(rows)`` reduces some of a sheet's rows to a state of one
    row in ``state_schema``, ``merge(states)`` turns several states into one, and ``finish(state)`` gives the sheet's
    result in ``schema``. Rows are reduced where they are read; only states are shuffled, one per sheet and task. The
    result must not depend on how a sheet was cut. The key column (as text, a null key as ``null_token``) comes first.
    """
    rows = df.select(sheet_key_text(df, key, null_token).alias("_sheet_key"), *[q(c) for c in df.columns if c != key])

    def keyed(states: dict):
        for name, state in states.items():
            yield state.assign(_sheet_key=name)

    def reduce_rows(batches):
        states: dict = {}
        for batch in batches:
            for name, part in batch.groupby("_sheet_key", sort=False):
                state = partial(part.drop(columns="_sheet_key"))
                states[name] = state if name not in states else merge(pd.concat([states[name], state], ignore_index=True))
            if len(states) > STATES_PER_TASK:
                yield from keyed(states)
                states = {}
        yield from keyed(states)

    def combine(name, states):
        state = states.drop(columns="_sheet_key")
        out = finish(merge(state) if len(state) > 1 else state)
        out.insert(0, key, name[0])
        return out

    ship_package(df.sparkSession)
    states = rows.mapInPandas(reduce_rows, f"_sheet_key string, {state_schema}")
    return states.groupBy("_sheet_key").applyInPandas(combine, f"`{key}` string, {schema}")
