"""Row numbers over many tasks equal those of a sort in one place."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyhouse.operators.numbering import number_rows
from tallyhouse.plans import clients


def test_numbers_are_gapless_and_in_order(spark):
    draw = random.Random(4)
    values = [(draw.randrange(500), draw.choice(["a", "b", None])) for _ in range(3000)]
    rows = spark.createDataFrame(values, "n int, `odd.name` string").repartition(7)
    order = [F.col("n").desc(), F.col("`odd.name`").asc_nulls_last()]
    got = sorted(tuple(r)[::-1] for r in number_rows(rows, order, "at").collect())
    assert [g[0] for g in got] == list(range(3000))
    want = sorted(values, key=lambda v: (-v[0], v[1] is None, v[1] or ""))
    assert [(g[2], g[1]) for g in got] == want


def test_an_empty_table_stays_empty(spark):
    empty = number_rows(spark.range(0), [F.col("id")])
    assert empty.columns == ["id", "row_no"] and empty.count() == 0


def test_departments_are_numbered_without_a_window(spark):
    names = [(f"d{i:04}",) for i in range(1000)] * 2 + [(None,)]
    dim = clients.dim_department(spark.createDataFrame(names, "departamento string"))
    assert "Window" not in dim._jdf.queryExecution().toString()
    got = sorted(dim.collect())
    assert [r.id for r in got] == list(range(1, 1002))
    assert [r.descricao for r in got] == sorted({n for n, in names if n}) + [None]
