"""Load strategies: replacement, append, reload, delete, slice and date-range replacement and
insert-if-absent, on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators import loads
from tallyhouse.operators.loads import Table

FACT = T.StructType([T.StructField("tenant", T.StringType()),
                     T.StructField("month", T.DateType()),
                     T.StructField("units", T.LongType())])
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _rows(df, *cols):
    """Rows as tuples, sorted with NULL first."""
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is not None, v) for v in row))


def test_replace_table_replaces_rows_and_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    loads.replace_table(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    loads.replace_table(spark.createDataFrame([(2.5,)], "z double"), path)
    back = spark.read.parquet(path)
    assert back.columns == ["z"] and _rows(back, "z") == [(2.5,)]


def test_append_matches_columns_by_name(spark, tmp_path):
    table = Table(str(tmp_path / "t"), T.StructType([T.StructField("a", T.IntegerType()),
                                                      T.StructField("b", T.StringType())]))
    loads.append_table(spark.createDataFrame([(1, "x")], "a int, b string"), table)
    loads.append_table(spark.createDataFrame([("y", 2)], "b string, a int"), table)
    assert _rows(table.read(spark), "a", "b") == [(1, "x"), (2, "y")]


def test_truncate_reload_keeps_declared_schema(spark, tmp_path):
    table = Table(str(tmp_path / "t"), T.StructType([T.StructField("a", T.LongType())]))
    loads.truncate_reload(spark.createDataFrame([(1,), (2,)], "a int"), table)
    loads.truncate_reload(spark.createDataFrame([(3,)], "a int"), table)
    back = spark.read.parquet(table.path)
    assert back.schema["a"].dataType == T.LongType() and _rows(back, "a") == [(3,)]


def test_delete_where_needs_a_predicate_and_keeps_unknown_rows(spark, tmp_path):
    table = Table(str(tmp_path / "t"), T.StructType([T.StructField("s", T.IntegerType())]))
    loads.replace_table(spark.createDataFrame([(200,), (500,), (None,), (200,)], "s int"),
                        table.path)
    with pytest.raises(ValueError):
        loads.delete_where(table, spark, None)
    assert len(table.read(spark).collect()) == 4
    loads.delete_where(table, spark, F.col("s") != 200)
    assert _rows(table.read(spark), "s") == [(None,), (200,), (200,)]


def test_delete_where_failure_leaves_table(spark, tmp_path):
    table = Table(str(tmp_path / "t"), T.StructType([T.StructField("s", T.StringType())]))
    loads.replace_table(spark.createDataFrame([("1",), ("x",)], "s string"), table.path)
    with pytest.raises(Exception):
        loads.delete_where(table, spark, F.col("s").cast("int") > 0)
    assert _rows(table.read(spark), "s") == [("1",), ("x",)]


def test_replace_slices_only_touches_listed_partitions(spark, tmp_path):
    table = Table(str(tmp_path / "fact"), FACT, ("tenant", "month"))
    a = spark.createDataFrame([("a", JAN, 1), ("a", FEB, 2)], FACT)
    b = spark.createDataFrame([("b", FEB, 3)], FACT)
    loads.replace_slices(a, table, [{"tenant": "a", "month": JAN}, {"tenant": "a", "month": FEB}])
    loads.replace_slices(b, table, [{"tenant": "b", "month": FEB}])
    assert _rows(table.read(spark), "tenant", "month", "units") == [
        ("a", JAN, 1), ("a", FEB, 2), ("b", FEB, 3)]
    again = spark.createDataFrame([("a", FEB, 9)], FACT)
    loads.replace_slices(again, table, [{"tenant": "a", "month": FEB}])
    assert _rows(table.read(spark), "tenant", "month", "units") == [
        ("a", JAN, 1), ("a", FEB, 9), ("b", FEB, 3)]


def test_replace_slices_with_empty_batch_empties_the_slice(spark, tmp_path):
    table = Table(str(tmp_path / "fact"), FACT, ("tenant", "month"))
    loads.replace_slices(spark.createDataFrame([("a", JAN, 1), ("b", JAN, 2)], FACT), table,
                         [{"tenant": "a", "month": JAN}, {"tenant": "b", "month": JAN}])
    loads.replace_slices(spark.createDataFrame([], FACT), table, [{"tenant": "a", "month": JAN}])
    assert _rows(table.read(spark), "tenant", "units") == [("b", 2)]


def test_replace_slices_rejects_rows_outside_the_slices(spark, tmp_path):
    table = Table(str(tmp_path / "fact"), FACT, ("tenant", "month"))
    with pytest.raises(ValueError):
        loads.replace_slices(spark.createDataFrame([("a", JAN, 1)], FACT), table,
                             [{"tenant": "a", "month": FEB}])


LINES = T.StructType([T.StructField("data", T.TimestampNTZType()),
                      T.StructField("v", T.IntegerType())])


def _ts(y, m, d):
    return dt.datetime(y, m, d)


def test_replace_date_range_replaces_both_bounds_only(spark, tmp_path):
    schema = T.StructType(list(LINES.fields) + [T.StructField("mes", T.DateType())])
    table = Table(str(tmp_path / "fact"), schema, ("mes",))
    start, end = dt.date(2024, 1, 10), dt.date(2024, 2, 10)
    old = [(_ts(2024, 1, 9), 1), (_ts(2024, 1, 10), 2), (_ts(2024, 2, 10), 3),
           (_ts(2024, 2, 11), 4)]
    first = spark.createDataFrame(old, LINES).withColumn("mes", F.trunc(F.col("data").cast("date"),
                                                                      "month"))
    loads.replace_slices(first, table, [{"mes": JAN}, {"mes": FEB}])
    batch = spark.createDataFrame([(_ts(2024, 1, 20), 5)], LINES)
    loads.replace_date_range(batch, table, "data", start, end, "mes")
    assert _rows(table.read(spark), "v") == [(1,), (4,), (5,)]
    loads.replace_date_range(spark.createDataFrame([], LINES), table, "data", start, end, "mes")
    assert _rows(table.read(spark), "v") == [(1,), (4,)]


def test_replace_date_range_rejects_rows_outside(spark, tmp_path):
    schema = T.StructType(list(LINES.fields) + [T.StructField("mes", T.DateType())])
    table = Table(str(tmp_path / "fact"), schema, ("mes",))
    with pytest.raises(ValueError):
        loads.replace_date_range(spark.createDataFrame([(_ts(2024, 3, 1), 1)], LINES), table,
                                 "data", dt.date(2024, 1, 1), dt.date(2024, 1, 31), "mes")


def test_insert_if_absent_first_version_wins_and_null_keys_repeat(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    table = Table(str(tmp_path / "dim"), schema)
    loads.insert_if_absent(spark.createDataFrame([(1, "old")], schema), table, ["k"])
    snap = spark.createDataFrame([(1, "new"), (2, "x"), (2, "x"), (None, "n")], schema)
    loads.insert_if_absent(snap, table, ["k"])
    loads.insert_if_absent(snap, table, ["k"])
    got = sorted(((r["k"] if r["k"] is not None else -1), r["v"]) for r in table.read(spark).collect())
    assert got == [(-1, "n"), (-1, "n"), (1, "old"), (2, "x"), (2, "x")]


def test_failed_replacement_keeps_the_old_rows(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType())])
    table = Table(str(tmp_path / "kept"), schema)
    loads.replace_table(spark.range(3), table.path)
    wrong = spark.createDataFrame([("1",), ("not a number",)], "id string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        loads.truncate_reload(wrong, table)
    with pytest.raises(Exception, match="made to fail"):
        loads.replace_table(spark.range(2).select(F.raise_error(F.lit("made to fail")).cast("long")
                                            .alias("id")), table.path)
    assert sorted(r.id for r in table.read(spark).collect()) == [0, 1, 2]


def test_each_row_of_a_replacement_is_written_once(spark, tmp_path):
    path, written = str(tmp_path / "once"), spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        written.add(1)
        return value

    for _ in range(2):
        loads.replace_table(spark.range(20).select(counted("id").alias("id")), path)
    assert written.value == 40 and spark.read.parquet(path).count() == 20
    # A table can be replaced by rows computed from itself.
    loads.replace_table(spark.read.parquet(path).filter("id < 5"), path)
    assert _rows(spark.read.parquet(path), "id") == [(i,) for i in range(5)]
    assert [p.name for p in tmp_path.iterdir()] == ["once"]


def test_replacing_a_partitioned_table_drops_partitions_without_rows(spark, tmp_path):
    path = str(tmp_path / "parts")
    for first in (0, 3):
        rows = spark.range(first, 6).withColumn("part", (F.col("id") / 2).cast("int"))
        loads.replace_table(rows, path, ["part"])
    assert _rows(spark.read.parquet(path), "id", "part") == [(3, 1), (4, 2), (5, 2)]
    loads.replace_table(spark.range(0).withColumn("part", F.lit(1)), path, ["part"])
    assert Table(path, T.StructType([T.StructField("id", T.LongType())])).read(spark).count() == 0


def _sides_of_the_join(spark, rows) -> tuple[str, str]:
    """The plan's text of the left and the right side of its anti-join."""
    text = rows._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    lines = text.splitlines()
    start = next(n for n, line in enumerate(lines) if "LeftAnti" in line)
    depth = len(lines[start]) - len(lines[start].lstrip(" :+-"))
    below = [len(x) - len(x.lstrip(" :+-")) for x in lines]
    right = next(n for n in range(start + 1, len(lines))
                 if below[n] == depth + 3 and lines[n][depth] == "+")
    return "\n".join(lines[start:right]), "\n".join(lines[right:])


def test_new_keys_are_found_without_shuffling_a_bucketed_table(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    table = Table(str(tmp_path / "dim"), schema, bucket_by=("k",), buckets=4)
    snapshot = spark.createDataFrame([(i % 50, "old") for i in range(60)] + [(None, "n")], schema)
    loads.insert_if_absent(snapshot, table, ["k"])
    later = spark.createDataFrame([(i, "new") for i in range(40, 70)] + [(None, "n")], schema)
    # The declared number of buckets of an existing table does not matter.
    again = Table(table.path, schema, bucket_by=("k",), buckets=9)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left, right = _sides_of_the_join(spark, loads.absent_rows(later, again, ["k"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" in left and "Exchange" not in right and "Bucketed: true" in right
    loads.insert_if_absent(later, again, ["k"])
    want = [(i % 50, "old") for i in range(60)] + [(i, "new") for i in range(50, 70)] + [(None, "n")] * 2
    assert _rows(again.read(spark), "k", "v") == sorted(
        want, key=lambda row: tuple((v is not None, v) for v in row))
    # One file for each bucket and load, and other sessions read the same table.
    assert len(list((tmp_path / "dim").glob("*.parquet"))) <= 8
    assert again.read(spark.newSession()).count() == len(want)
    with pytest.raises(ValueError, match="not in buckets"):
        loads.replace_table(snapshot, str(tmp_path / "plain"))
        Table(str(tmp_path / "plain"), schema, bucket_by=("k",)).read(spark)
