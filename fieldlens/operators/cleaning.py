"""Row and column cleaning steps shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_header_row(columns: list[str]) -> Column:
    """True when every listed field holds exactly its own column name (null never does)."""
    tests = [F.coalesce(F.col(c) == F.lit(c), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a & b, tests)


def drop_header_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove rows that repeat the header, as left where CSV files were joined."""
    return df.filter(~is_header_row(columns or df.columns))


def select_complete_rows(
    df: DataFrame, outputs: dict[str, Column], required: list[str] | None = None, carried: list[str] | None = None
) -> DataFrame:
    """Project ``outputs`` and keep only rows where none of ``required`` (default: all) is null.

    ``df.select(...).na.drop()`` lets Catalyst push the null test beneath
    the projection by substituting the expressions, so every expression is
    evaluated twice.  Emitting each complete row through a generator keeps
    the test above the projection and evaluates each expression once.  The
    outputs should be cheap expressions over already projected columns.
    Columns named in ``carried`` pass beside the generator as they are, so
    filters on them reach the scan and unused ones are never read.
    """
    tested = outputs if required is None else {k: outputs[k] for k in required}
    complete = reduce(lambda a, b: a & b, [c.isNotNull() for c in tested.values()])
    carried = carried or []
    row = F.struct(*[c.alias(name) for name, c in outputs.items() if name not in carried])
    complete_rows = df.select(*carried, F.inline(F.when(complete, F.array(row)).otherwise(F.array())))
    return complete_rows.select(*outputs)


def fill_missing_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace null numeric values of ``columns`` with 0.0; text stays as it is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in columns})
