"""Applying a caller's own per-row Python function to a column.

The function runs in Arrow batches (a pandas UDF), never one row per call
across the JVM boundary.  Random functions are marked nondeterministic so
Spark neither merges two calls nor re-evaluates one inconsistently.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHIPPED_ELSEWHERE = ("builtins", "pandas", "numpy", "pyarrow", "pyspark")


def _ship_by_value(fn: Callable) -> None:
    """Send this module and the module of ``fn`` to the Python workers by value.

    Then a caller's function runs on executors where neither this library nor
    the caller's own module is installed.
    """
    for name in {__name__, getattr(fn, "__module__", None)}:
        module = sys.modules.get(name) if name else None
        if module is None or name == "__main__" or name.split(".")[0] in _SHIPPED_ELSEWHERE:
            continue
        cloudpickle.register_pickle_by_value(module)


def row_function(fn: Callable, random: bool = False, takes_value: bool = True):
    """Wrap ``fn`` (value -> text, or no argument -> text) as a vectorised string UDF."""
    _ship_by_value(fn)
    if takes_value:
        def run(values: pd.Series) -> pd.Series:
            out = [fn(None if (v is None or (isinstance(v, float) and v != v)) else v) for v in values]
            return pd.Series([None if o is None else str(o) for o in out], dtype=object)
    else:
        def run(values: pd.Series) -> pd.Series:
            return pd.Series([None if (o := fn()) is None else str(o) for _ in range(len(values))], dtype=object)
    udf = F.pandas_udf(run, "string")
    return udf.asNondeterministic() if random else udf


def apply_row_function(df: DataFrame, column: str | None, fn: Callable, output: str = "value",
                       random: bool = False) -> DataFrame:
    """``df`` with ``output`` = ``fn`` applied to ``column`` per row (``fn()`` when column is None)."""
    if column is None:
        udf = row_function(fn, random, takes_value=False)
        return df.withColumn(output, udf(F.lit(0)))
    return df.withColumn(output, row_function(fn, random)(F.col(column)))
