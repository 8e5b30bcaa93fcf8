"""JDBC snapshots against an in-memory Derby database (bundled with Spark, no server): whole
copies, key-range copies equal to whole copies for every k, and query scans."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.jdbc import (FolderReader, JdbcReader, balanced_key_ranges,
                                     key_range_predicates, partitioned_snapshot, snapshot,
                                     table_bounds)

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@pytest.fixture(scope="module")
def derby(spark):
    url = f"jdbc:derby:memory:th{uuid.uuid4().hex[:8]};create=true"
    # Company 3 holds more than half of the rows; some keys are NULL; the last rows repeat.
    rows = [((3 if i % 2 else i % 7) if i % 11 else None, i if i % 13 else None, f"nome {i}")
            for i in range(200)]
    rows += rows[:5]
    df = spark.createDataFrame(rows, "EMPRESA long, CODIGO long, NOME string")
    df.write.format("jdbc").option("url", url).option("dbtable", "FUNC") \
        .option("driver", DRIVER).mode("overwrite").save()
    return JdbcReader(spark, url, {"driver": DRIVER}), sorted(rows, key=str)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_whole_snapshot(spark, derby, tmp_path):
    reader, rows = derby
    path = str(tmp_path / "func")
    snapshot(reader, "FUNC", path)
    assert _sorted(spark.read.parquet(path)) == rows


@pytest.mark.parametrize("k", [1, 2, 3, 8, 50])
@pytest.mark.parametrize("split", [None, "CODIGO"])
def test_key_range_snapshot_equals_whole_copy(spark, derby, tmp_path, k, split):
    reader, rows = derby
    path = str(tmp_path / f"func{k}{split}")
    partitioned_snapshot(reader, "FUNC", "EMPRESA", k, path, split_column=split)
    assert _sorted(spark.read.parquet(path)) == rows


def test_hot_key_is_read_in_several_ranges(spark, derby):
    reader, rows = derby
    preds = balanced_key_ranges(reader, "FUNC", "EMPRESA", 8, "CODIGO")
    hot = [p for p in preds if p.startswith("CODIGO") or "EMPRESA = 3" in p]
    assert len(hot) >= 4
    sizes = [reader.table_in_ranges("FUNC", [p]).count() for p in preds]
    assert sum(sizes) == len(rows) and max(sizes) <= len(rows) // 4


def test_balanced_ranges_over_parquet(spark, sf001):
    reader = FolderReader(spark, sf001)
    preds = balanced_key_ranges(reader, "employee_calc", "codigoempresa", 6, "idfpc")
    whole = reader.table("employee_calc").count()
    sizes = [reader.table_in_ranges("employee_calc", [p]).count() for p in preds]
    assert sum(sizes) == whole


def test_bounds_and_query(spark, derby):
    reader, rows = derby
    n, lo, hi = table_bounds(reader, "FUNC", "EMPRESA")
    assert (n, lo, hi) == (len(rows), 0, 6)
    assert reader.query("SELECT COUNT(*) AS N FROM FUNC WHERE EMPRESA IS NULL").first()[0] > 0
    got = reader.query("SELECT COUNT(DISTINCT EMPRESA) AS N FROM FUNC").first()["N"]
    assert got == 7


def test_predicates_cover_every_key_once():
    preds = key_range_predicates("c", 0, 100, 4)
    assert preds[-1] == "c IS NULL" and len(preds) == 5
    assert key_range_predicates("c", 5, 5, 3) == ["c IS NOT NULL", "c IS NULL"]
    with pytest.raises(ValueError):
        key_range_predicates("c", 0, 1, 0)


def test_reading_a_filtered_table_pushes_the_filter(spark, derby):
    reader, _ = derby
    plan = reader.table("FUNC").filter(F.col("EMPRESA") == 3)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(EMPRESA,3)" in plan


def test_database_targets_replace_reload_and_append(spark):
    from tallyhouse.sources.jdbc import JdbcTarget

    url = f"jdbc:derby:memory:tgt{uuid.uuid4().hex[:8]};create=true"
    target = JdbcTarget(url, {"driver": DRIVER}, connections=2)
    reader = JdbcReader(spark, url, {"driver": DRIVER})
    target.replace(spark.createDataFrame([(1, "a")], "ID int, NOME string"), "DIM")
    target.replace(spark.createDataFrame([(1.5,)], "VALOR double"), "DIM")
    assert reader.table("DIM").columns == ["VALOR"]

    target.replace(spark.createDataFrame([(1, "a"), (2, "b")], "ID bigint, NOME string"), "DIM2")
    target.truncate_reload(spark.createDataFrame([(3, "c")], "ID int, NOME string"), "DIM2")
    back = reader.table("DIM2")
    assert back.schema["ID"].dataType.simpleString() == "bigint"
    assert [tuple(r) for r in back.collect()] == [(3, "c")]

    target.append(spark.createDataFrame([("d", 4)], "NOME string, ID int"), "DIM2")
    assert sorted(tuple(r) for r in reader.table("DIM2").collect()) == [(3, "c"), (4, "d")]


class Busy(JdbcReader):
    """A database to which other programs add a row after each of the first ``changes`` copies."""

    changes = 0

    def table_in_ranges(self, name, predicates):
        self.copied = [*getattr(self, "copied", []), len(predicates)]
        return super().table_in_ranges(name, predicates)

    def query(self, sql):
        if "placed" in sql and self.changes:
            self.changes -= 1
            self.spark.createDataFrame([(4, 900 + self.changes, "late")],
                                       "EMPRESA long, CODIGO long, NOME string").write.jdbc(
                self.url, "FUNC", mode="append", properties=self.properties)
        return super().query(sql)


def test_ranges_that_changed_during_the_copy_are_read_again(spark, tmp_path):
    url, path = f"jdbc:derby:memory:busy{uuid.uuid4().hex[:8]};create=true", str(tmp_path / "func")
    reader = Busy(spark, url, {"driver": DRIVER})
    rows = spark.range(90).select((F.col("id") % 9).alias("EMPRESA"), F.col("id").alias("CODIGO"),
                                  F.lit("x").alias("NOME"))
    rows.write.jdbc(url, "FUNC", properties=reader.properties)
    reader.changes = 2
    partitioned_snapshot(reader, "FUNC", "EMPRESA", 4, path)
    assert _sorted(spark.read.parquet(path)) == _sorted(reader.table("FUNC"))
    assert spark.read.parquet(path).count() == 92
    assert len(reader.copied) == 3 and reader.copied[1:] == [1, 1] and reader.copied[0] > 3
    reader.changes = 9
    with pytest.raises(RuntimeError, match="kept changing"):
        partitioned_snapshot(reader, "FUNC", "EMPRESA", 4, path, passes=3)
    assert spark.read.parquet(path).count() == 92
    assert [p.name for p in tmp_path.iterdir()] == ["func"]
