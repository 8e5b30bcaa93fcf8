"""Bind a staged table's columns by position.

The payroll source returns bare tuples, so staged columns carry no trustworthy names. A layout
is an ordered list of ``(name, cast)`` pairs, where ``cast`` is a Spark SQL type name or ``None``
to keep the source type. Columns beyond the layout (such as the extraction date) are ignored;
a table with fewer columns than the layout is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Layout = Sequence[tuple[str, str | None]]


def bind_by_position(df: DataFrame, layout: Layout) -> DataFrame:
    columns = df.columns
    if len(columns) < len(layout):
        raise ValueError(f"table has {len(columns)} columns, the layout needs {len(layout)}")
    out = []
    for i, (name, cast) in enumerate(layout):
        c = F.col(f"`{columns[i]}`")
        out.append((c.cast(cast) if cast else c).alias(name))
    return df.select(*out)


def layout_of(names: Sequence[str], casts: dict[str, str] | None = None) -> list[tuple[str, str | None]]:
    """Build a layout from column names in source order and the few columns that are cast."""
    casts = casts or {}
    unknown = set(casts) - set(names)
    if unknown:
        raise ValueError(f"casts for unknown columns: {sorted(unknown)}")
    return [(n, casts.get(n)) for n in names]
