"""Snapshots of source-database tables into staging.

A source is reached through a reader: :class:`JdbcReader` for PostgreSQL, MySQL, Oracle or
Firebird over JDBC (the caller supplies the URL, driver and credentials as connection
properties), or :class:`FolderReader` for a source exported as Parquet files. Both expose the
same three reads: a whole table, a table restricted to key-range predicates, and an arbitrary
query. Over JDBC each range is its own partition and task; over Parquet the ranges become one
filtered scan, since the files are already read in parallel splits.

Large tables are copied in parallel key-range reads. Ranges are balanced by row count, not
by key width: one aggregate query on the source gives a coarse histogram of the key (a fixed
number of buckets, however large the table), a second finds the keys that alone hold more than
a range's share of rows. Consecutive buckets are merged into ranges of about equal rows, and
each such hot key is read on its own, cut further into ranges of a second column when one is
given, so a company holding a third of all rows is read by many tasks. One more range takes
the NULL keys. Every row matches exactly one range, so the copy equals a whole-table copy for
every ``k`` (unordered offset pages would not). All ranges are written by one job, so no page
can replace what another appended.

Parallel reads of a table in use see it at different moments. After the copy, the rows and the key
sum of every range are therefore compared with the source, and ranges that changed meanwhile are
read again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.loads import (path_exists, remove_made, replace_table,
                                        replace_with_files)
from tallyhouse.sources.tables import SourceFolder

# Row count from which a table is reported as one to read in pages, and rows per page.
PAGING_THRESHOLD = 300_000
PAGE_ROWS = 50_000


@dataclass
class JdbcReader:
    """A database reached over JDBC. ``properties`` holds user, password, driver, fetchsize and
    dialect options such as a Firebird ``charSet``; they never appear in any column."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=dict(self.properties))

    def query(self, sql: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("query", sql)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader.load()

    def table_in_ranges(self, name: str, predicates: Sequence[str]) -> DataFrame:
        """One partition per predicate, each read by its own task."""
        return self.spark.read.jdbc(self.url, name, predicates=list(predicates),
                                    properties=dict(self.properties))


@dataclass
class JdbcTarget:
    """Warehouse tables in a database reached over JDBC: the three load strategies a database
    target supports directly. ``connections`` caps the concurrent writing connections: only the
    write runs in that many tasks, not the computation before it. ``batch_rows`` is the insert
    batch size."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    batch_rows: int = 10_000

    def _writer(self, df: DataFrame, table: str, mode: str, truncate: bool = False):
        writer = (df.repartition(self.connections).write.format("jdbc").mode(mode)
                  .option("url", self.url).option("dbtable", table)
                  .option("batchsize", str(self.batch_rows))
                  .option("truncate", "true" if truncate else "false"))
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        return writer

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace the table's rows and schema (drop, create from the batch, insert)."""
        self._writer(df, table, "overwrite").save()

    def truncate_reload(self, df: DataFrame, table: str) -> None:
        """Empty the table and refill it, keeping the table's own schema and grants."""
        self._writer(df, table, "overwrite", truncate=True).save()

    def append(self, df: DataFrame, table: str) -> None:
        """Append the batch; columns are matched to the table's by name."""
        self._writer(df, table, "append").save()


@dataclass
class FolderReader:
    """A source exported as ``<table>.parquet`` files; queries run as Spark SQL over views
    named after the tables."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return SourceFolder(self.spark, self.folder)[name]

    def query(self, sql: str, tables: Iterable[str] = ()) -> DataFrame:
        src = SourceFolder(self.spark, self.folder)
        src.register_views(tuple(tables))
        return self.spark.sql(sql)

    def table_in_ranges(self, name: str, predicates: Sequence[str]) -> DataFrame:
        """One scan keeping the rows of any range. Parquet files are already read in parallel
        splits, so a scan per range would only read the files again and again."""
        keep = " OR ".join(f"({p})" for p in predicates)
        return self.table(name).filter(F.expr(keep))


def key_range_predicates(column: str, lower: int, upper: int, k: int) -> list[str]:
    """``k`` half-open intervals covering every value of ``column`` (the first and last are
    unbounded), plus one interval for NULL keys."""
    if k < 1:
        raise ValueError("k must be at least 1")
    if k == 1 or upper <= lower:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    step = max(1, math.ceil((upper - lower + 1) / k))
    cuts = sorted({lower + i * step for i in range(1, k) if lower + i * step <= upper})
    preds = [f"{column} < {cuts[0]}"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    preds.append(f"{column} IS NULL")
    return preds


def table_bounds(reader, table: str, column: str) -> tuple[int, int | None, int | None]:
    """Row count and key bounds of a source table from a single aggregate query."""
    sql = (f"SELECT count(*) AS n, min({column}) AS lo, max({column}) AS hi FROM {table}")
    if isinstance(reader, FolderReader):
        row = reader.query(sql, [table]).first()
    else:
        row = reader.query(sql).first()
    # By position: databases such as Derby and Oracle upper-case unquoted aliases.
    return int(row[0]), row[1], row[2]


def row_counts(readers: Mapping[str, object], threshold: int = PAGING_THRESHOLD,
               page_rows: int = PAGE_ROWS) -> DataFrame:
    """``(table_name, row_count, paged, pages)`` per source table: whether the table is copied
    whole or in pages of ``page_rows`` rows. ``readers`` maps table name to its reader."""
    counted = None
    for name, reader in readers.items():
        one = reader.table(name).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counted = one if counted is None else counted.unionByName(one)
    paged = F.col("row_count") >= F.lit(threshold)
    return counted.select(
        "table_name", F.col("row_count").cast("bigint"), paged.alias("paged"),
        F.when(paged, F.ceil(F.col("row_count") / F.lit(page_rows)))
        .otherwise(F.lit(1)).cast("int").alias("pages"))


def snapshot(reader, table: str, staging_path: str,
             stamps: Mapping[str, Column] | None = None) -> None:
    """Copy a whole table or view, replacing the previous staging copy's rows and schema. ``stamps``
    are added as last columns."""
    replace_table(reader.table(table).withColumns(dict(stamps or {})), staging_path)


# Buckets of the key histogram per requested range; the histogram has at most this many rows
# times ``k``, whatever the table's size.
HISTOGRAM_BUCKETS_PER_RANGE = 8


def _run_query(reader, sql: str, table: str) -> list:
    if isinstance(reader, FolderReader):
        return reader.query(sql, [table]).collect()
    return reader.query(sql).collect()


def _literal(value) -> str:
    return str(int(value))


def _merge_buckets(buckets: list[tuple[int, int]], target: int) -> list[int]:
    """Cut points (key values) that merge consecutive ``(first key, rows)`` buckets into
    ranges of about ``target`` rows."""
    cuts, filled = [], 0
    for first_key, rows in buckets:
        if filled and filled + rows > target:
            cuts.append(first_key)
            filled = 0
        filled += rows
    return cuts


def _range_predicates(column: str, cuts: list[int], extra: str = "") -> list[str]:
    """Half-open ranges between the cut points, the first and last unbounded."""
    suffix = f" AND {extra}" if extra else ""
    if not cuts:
        return [f"{column} IS NOT NULL{suffix}"]
    preds = [f"{column} < {_literal(cuts[0])}{suffix}"]
    preds += [f"{column} >= {_literal(a)} AND {column} < {_literal(b)}{suffix}"
              for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {_literal(cuts[-1])}{suffix}")
    return preds


def balanced_key_ranges(reader, table: str, column: str, k: int,
                        split_column: str | None = None) -> list[str]:
    """Predicates of about ``k`` key ranges of equal row counts, covering every row once.

    Keys holding more than ``1/k`` of the rows each get their own predicate, cut into ranges of
    ``split_column`` (plus its NULLs) when one is given. Needs integer keys.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n, lower, upper = table_bounds(reader, table, column)
    if lower is None:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    target = max(1, math.ceil(n / k))
    hot_rows = _run_query(reader, (
        f"SELECT {column} AS hot_key, COUNT(*) AS hot_rows FROM {table} "
        f"WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING COUNT(*) > {target}"), table)
    hot = {int(r[0]): int(r[1]) for r in hot_rows}
    not_hot = (f"{column} NOT IN ({', '.join(_literal(v) for v in sorted(hot))})"
               if hot else "")
    width = max(1, math.ceil((int(upper) - int(lower) + 1) / (k * HISTOGRAM_BUCKETS_PER_RANGE)))
    bucket = f"FLOOR(({column} - {_literal(lower)}) / {width})"
    where = f"{column} IS NOT NULL" + (f" AND {not_hot}" if not_hot else "")
    histogram = _run_query(reader, (
        f"SELECT bucket, MIN(k) AS first_key, COUNT(*) AS bucket_rows FROM "
        f"(SELECT {bucket} AS bucket, {column} AS k FROM {table} WHERE {where}) keyed "
        f"GROUP BY bucket"), table)
    buckets = sorted((int(r[1]), int(r[2])) for r in histogram)
    preds = []
    if buckets or not hot:
        preds += _range_predicates(column, _merge_buckets(buckets, target), not_hot)
    for value, rows in sorted(hot.items()):
        preds += _hot_key_predicates(reader, table, column, value, rows, target, split_column)
    preds.append(f"{column} IS NULL")
    return preds


def _hot_key_predicates(reader, table: str, column: str, value: int, rows: int, target: int,
                        split_column: str | None) -> list[str]:
    key = f"{column} = {_literal(value)}"
    pieces = math.ceil(rows / target)
    if not split_column or pieces < 2:
        return [key]
    bounds = _run_query(reader, (f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table} "
                                 f"WHERE {key}"), table)[0]
    if bounds[0] is None:
        return [key]
    lo, hi = int(bounds[0]), int(bounds[1])
    step = max(1, math.ceil((hi - lo + 1) / pieces))
    cuts = [lo + i * step for i in range(1, pieces) if lo + i * step <= hi]
    return _range_predicates(split_column, cuts, key) + [f"{key} AND {split_column} IS NULL"]


def partitioned_snapshot(reader, table: str, column: str, k: int, staging_path: str,
                         split_column: str | None = None, passes: int = 5,
                         stamps: Mapping[str, Column] | None = None) -> None:
    """Copy a table in about ``k`` parallel key ranges of ``column`` balanced by rows, plus a
    NULL range. Hot keys are cut further by ``split_column`` when given. ``stamps`` are added as last
    columns.

    Ranges whose row count or key sum differs from the source afterwards are read again, up to
    ``passes`` reads in all; a table that still changes then is an error, and the old copy stays. An
    update that leaves both figures as they are is not noticed. Exported Parquet files do not
    change and are read in parallel anyway, so they are copied whole.
    """
    if isinstance(reader, FolderReader):
        snapshot(reader, table, staging_path, stamps)
        return
    spark, stamps = reader.spark, dict(stamps or {})
    ranges = balanced_key_ranges(reader, table, column, k, split_column)
    work = f"{staging_path.rstrip('/')}.ranges-{uuid.uuid4().hex[:12]}"
    current, schema = {}, reader.table(table).withColumns(stamps).schema
    try:
        changed = list(range(len(ranges)))
        for number in range(passes):
            folder = f"{work}/{number}"
            _copy_ranges(reader, table, {n: ranges[n] for n in changed}, folder, stamps)
            current |= {n: f"{folder}/{RANGE}={n}" for n in changed}
            copied = _copied_sums(spark, folder, column, schema)
            source = _source_sums(reader, table, column, {n: ranges[n] for n in changed})
            changed = [n for n in changed if copied.get(n, (0, 0)) != source.get(n, (0, 0))]
            if not changed:
                break
        else:
            raise RuntimeError(f"{table} kept changing in {len(changed)} ranges while it was copied")
        replace_with_files(spark, staging_path,
                           [path for path in current.values() if path_exists(spark, path)], schema)
    finally:
        remove_made(spark, work)


# Column that holds a row's range while a table is copied.
RANGE = "copied_range"


def _copy_ranges(reader, table: str, ranges: Mapping[int, str], folder: str,
                 stamps: dict[str, Column]) -> None:
    """Write each range's rows to a folder of its own. A range is read as one partition."""
    numbers = F.array(*[F.lit(n) for n in ranges])
    rows = reader.table_in_ranges(table, list(ranges.values()))
    rows = rows.withColumns({**stamps, RANGE: numbers[F.spark_partition_id()]})
    rows.write.partitionBy(RANGE).parquet(folder)


def _copied_sums(spark: SparkSession, folder: str, column: str, schema) -> dict[int, tuple]:
    rows = spark.read.schema(f"`{column}` {schema[column].dataType.simpleString()}, {RANGE} int") \
        .parquet(folder)
    sums = rows.groupBy(RANGE).agg(F.count("*"), F.sum(F.col(column).cast("decimal(38,0)")))
    return {n: (rows, int(total or 0)) for n, rows, total in sums.collect()}


def _source_sums(reader, table: str, column: str, ranges: Mapping[int, str]) -> dict[int, tuple]:
    """Rows and key sum of the ranges as they are in the source now, from one query."""
    cases = " ".join(f"WHEN {condition} THEN {n}" for n, condition in ranges.items())
    found = reader.query(f"SELECT place, COUNT(*) AS n, SUM(k) AS total FROM (SELECT CASE {cases} END "
                         f"AS place, {column} AS k FROM {table}) placed GROUP BY place").collect()
    return {int(r[0]): (int(r[1]), int(r[2] or 0)) for r in found if r[0] is not None}


def snapshot_tables(reader, tables: Sequence[str], staging_root: str,
                    key_columns: Mapping[str, str] | None = None, ranges: int = 8,
                    split_columns: Mapping[str, str] | None = None,
                    stamps: Mapping[str, Column] | None = None) -> dict:
    """Stage each listed table under ``staging_root/<table>``.

    A table with a known key column is read in about ``ranges`` balanced key ranges, hot keys being
    cut by the table's split column when given. State as many ranges as the largest table needs
    for one range to fit a task. ``stamps`` are added to every copy as last columns. Returns the staging path of each table."""
    paths = {}
    for name in tables:
        target = f"{staging_root.rstrip('/')}/{name.split('.')[-1]}"
        column = (key_columns or {}).get(name)
        if column:
            partitioned_snapshot(reader, name, column, ranges, target,
                                 (split_columns or {}).get(name), stamps=stamps)
        else:
            snapshot(reader, name, target, stamps)
        paths[name] = target
    return paths
