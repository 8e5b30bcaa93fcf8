"""Load strategies for warehouse tables kept as folders of Parquet files.

* :func:`replace_table` - replace rows and schema (a staging copy).
* :func:`append_table` - append a batch, matching columns by name.
* :func:`truncate_reload` - empty a table and refill it, keeping its declared schema.
* :func:`delete_where` - delete the rows matching a required predicate.
* :func:`replace_slices` - replace whole partitions (one tenant's month of the billing fact).
* :func:`replace_date_range` - replace an inclusive date range, keeping other rows of the
  months it touches.
* :func:`insert_if_absent` - append the rows whose key is not yet in the table.

Every replacement computes the new content first and writes it before the old content goes.
Whole tables are written once, into a folder beside the old one, whose files then take the old
ones' place. Partition replacement uses Spark's dynamic partition overwrite, whose commit moves
the finished partitions into place only after every task succeeded; content that is computed from
the table it replaces is checkpointed first (a reliable checkpoint in ``spark.checkpoint.dir``),
which cuts the lineage so the overwrite never reads the files it is replacing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.session import shared_root

# Readers skip files whose names begin with an underscore.
BUCKET_MARK = "_buckets-"
# For text formats; Parquet has no use for them. Quotes are doubled, as spreadsheets expect.
TEXT_OPTIONS = {"header": True, "escape": '"'}
_SAFE_VALUE = re.compile(r"^[A-Za-z0-9_.\-]+$")


@dataclass(frozen=True)
class Table:
    """A table of files: its folder, declared schema and partition columns.

    Files are Parquet unless ``file_format`` names another of Spark's formats, such as ``csv`` for
    tables that people open themselves; that is for tables loaded by :func:`replace_slices`.

    A table that is joined by one key again and again can keep its rows in ``buckets`` by the hash of
    ``bucket_by``: such joins then read it without a shuffle. Choose as many buckets as it takes
    for one to fit a task. The number is kept with the table and holds from its first load on.
    """

    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = field(default=())
    bucket_by: tuple[str, ...] = field(default=())
    buckets: int = 16
    file_format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def data_schema(self) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name not in self.partition_by])

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows with the declared schema; an absent table reads as empty."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        if self.bucket_by:
            return spark.table(self.bucketed_name(spark))
        try:
            df = (spark.read.schema(self.schema).format(self.file_format).options(**TEXT_OPTIONS)
                  .load(self.path))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return spark.createDataFrame([], self.schema)
        return df.select(*self.columns)

    def bucketed_name(self, spark: SparkSession) -> str:
        """The name under which the session's catalog knows the bucketed folder. Spark keeps a
        table's buckets in its catalog, so every session has to be told of them."""
        name = f"bucketed_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            keys = ", ".join(f"`{c}`" for c in self.bucket_by)
            spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) "
                      f"INTO {self.stored_buckets(spark)} BUCKETS LOCATION '{self.path}'")
        spark.catalog.refreshTable(name)
        return name

    def stored_buckets(self, spark: SparkSession) -> int:
        """The number of buckets of the folder, told by an empty file's name. A new folder gets the
        declared number."""
        fs, folder = _located(spark, self.path)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        found = [int(n.removeprefix(BUCKET_MARK)) for n in names if n.startswith(BUCKET_MARK)]
        if names and not found:
            raise ValueError(f"{self.path} has rows that are not in buckets")
        if not found:
            fs.createNewFile(_located(spark, f"{self.path}/{BUCKET_MARK}{self.buckets}")[1])
        return found[0] if found else self.buckets

    def partition_path(self, values: dict) -> str:
        parts = []
        for name in self.partition_by:
            text = _partition_text(values[name])
            parts.append(f"{name}={text}")
        return "/".join([self.path.rstrip("/")] + parts)


def _located(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as that system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a working folder. Only for folders that the caller made itself in this run."""
    fs, place = _located(spark, path)
    fs.delete(place, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, asked of the file system that holds it."""
    fs, place = _located(spark, path)
    return bool(fs.exists(place))


def _partition_text(value) -> str:
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    if isinstance(value, dt.datetime):
        raise ValueError("timestamp partition values are not supported")
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    if not _SAFE_VALUE.match(text):
        raise ValueError(f"partition value {text!r} needs escaping; use plain codes")
    return text


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"batch lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it back.

    Used before overwriting a table that ``df`` was computed from, and wherever a stage's
    result must not be recomputed (a replayed task then reads the checkpoint, not the source).
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a table's rows and schema (used for staging copies).

    The new rows are written once, into a new folder beside the table. A value that cannot be cast,
    a lost source or a failed task then leaves the old table as it was; ``df`` may even read it.
    Only when all rows are written is the table emptied and their files moved in, which copies
    nothing on file systems that can rename.
    """
    spark = df.sparkSession
    fresh = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    fs, made = _located(spark, fresh)
    _, table = _located(spark, path)
    try:
        _overwrite(df, fresh, partition_by)
    except BaseException:
        fs.delete(made, True)
        raise
    if not fs.exists(table):
        _move(fs, made, table)
        return
    replace_with_files(spark, path, [fresh], df.schema, partition_by)
    fs.delete(made, True)


def replace_with_files(spark: SparkSession, path: str, folders: Sequence[str],
                       schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Empty the table at ``path`` and move in what lies in ``folders``, written with its schema."""
    _overwrite(spark.createDataFrame([], schema), path, partition_by)
    fs, table = _located(spark, path)
    for folder in folders:
        for file in fs.listStatus(_located(spark, folder)[1]):
            if file.getPath().getName() != "_SUCCESS":
                _move(fs, file.getPath(), table)


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}; the new rows are still there")


def _overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, table: Table) -> None:
    """Append a batch, matching its columns to the table's by name."""
    if table.bucket_by:
        name = table.bucketed_name(df.sparkSession)
        conform(df, table.schema).write.insertInto(name)
        return
    writer = conform(df, table.schema).write.mode("append")
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    writer.parquet(table.path)


def truncate_reload(df: DataFrame, table: Table) -> None:
    """Empty the table and refill it; the declared schema is kept whatever the batch's types."""
    replace_table(conform(df, table.schema), table.path, table.partition_by)


def reload_dimension(df: DataFrame, path: str) -> None:
    """Empty a dimension and refill it. Its columns and types are those of its first load; a
    later batch whose values do not fit them fails and leaves the old rows."""
    spark = df.sparkSession
    schema = spark.read.parquet(path).schema if path_exists(spark, path) else df.schema
    truncate_reload(df, Table(path, schema))


def replace_slices(batch: DataFrame, table: Table, slices: Iterable[dict]) -> None:
    """Replace the listed partitions of a partitioned table with the batch's rows.

    ``slices`` lists the partitions being replaced, as ``{column: value}``. Every batch row must
    belong to one of them. A listed partition that receives no rows ends up empty; partitions not
    listed are never touched.
    """
    if not table.partition_by:
        raise ValueError("replace_slices needs a partitioned table")
    spark = batch.sparkSession
    wanted = {tuple(_partition_text(s[c]) for c in table.partition_by) for s in slices}
    batch = materialize(conform(batch, table.schema))
    present = {tuple(_partition_text(r[c]) for c in table.partition_by)
               for r in batch.select(*table.partition_by).distinct().collect()}
    stray = present - wanted
    if stray:
        raise ValueError(f"batch rows fall outside the replaced slices: {sorted(stray)[:5]}")

    def writer(rows: DataFrame) -> DataFrameWriter:
        return rows.write.mode("overwrite").format(table.file_format).options(**TEXT_OPTIONS)

    if present:
        (writer(batch).option("partitionOverwriteMode", "dynamic")
         .partitionBy(*table.partition_by).save(table.path))
    for values in sorted(wanted - present):
        target = dict(zip(table.partition_by, values))
        empty = spark.createDataFrame([], table.data_schema)
        writer(empty).save(table.partition_path(target))


def replace_where(table: Table, predicate: Column, batch: DataFrame | None,
                  affected: Iterable[dict]) -> None:
    """Replace the rows matching ``predicate`` inside the ``affected`` partitions with ``batch``.

    Rows of those partitions for which the predicate is false or NULL are kept.
    """
    spark = (batch.sparkSession if batch is not None else None)
    affected = list(affected)
    if spark is None:
        raise ValueError("replace_where needs a batch (it may be empty)")
    current = table.read(spark)
    in_scope = _partition_filter(table, affected)
    kept = current.filter(in_scope & ~F.coalesce(predicate, F.lit(False)))
    new_rows = kept.unionByName(conform(batch, table.schema))
    replace_slices(new_rows, table, affected)


def _partition_filter(table: Table, slices: list[dict]) -> Column:
    cond = F.lit(False)
    for s in slices:
        one = F.lit(True)
        for c in table.partition_by:
            one = one & (F.col(c).eqNullSafe(F.lit(s[c])))
        cond = cond | one
    return cond


def delete_where(table: Table, spark: SparkSession, predicate: Column | None) -> None:
    """Delete the rows for which ``predicate`` is true; keep rows where it is false or NULL.

    A call without a predicate is refused before anything is read or written. The new content
    is written before the old goes, so an error in evaluating the predicate leaves the table as it
    was.
    """
    if predicate is None:
        raise ValueError("delete_where needs a predicate; refusing to delete every row")
    if not isinstance(predicate, Column):
        raise TypeError("predicate must be a Column expression")
    current = table.read(spark)
    kept = current.filter(~F.coalesce(predicate, F.lit(False)))
    if table.partition_by:
        slices = [r.asDict() for r in current.select(*table.partition_by).distinct().collect()]
        replace_slices(kept, table, slices)
    else:
        replace_table(kept, table.path)


def replace_date_range(batch: DataFrame, table: Table, column: str, start: dt.date,
                       end: dt.date, month_column: str) -> None:
    """Replace the rows whose ``column`` lies from ``start`` to ``end`` (both at midnight,
    both included) with ``batch``; rows outside the range, or NULL, stay.

    The table is partitioned by ``month_column`` (the first day of ``column``'s month), and the
    months touched are derived from the range itself, so an empty batch empties the range.
    """
    if end < start:
        raise ValueError("range end before start")
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz")
    months = []
    m = start.replace(day=1)
    while m <= end:
        months.append({month_column: m})
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    outside = batch.filter(~F.col(column).between(lo, hi) | F.col(column).isNull())
    if outside.limit(1).count() > 0:
        raise ValueError("batch rows fall outside the replaced date range")
    batch = batch.withColumn(month_column, F.trunc(F.col(column).cast("date"), "month"))
    replace_where(table, F.col(column).between(lo, hi), batch, months)


def insert_if_absent(snapshot: DataFrame, table: Table, keys: Sequence[str]) -> None:
    """Append snapshot rows whose key is absent from the table; existing keys keep their first
    version.

    Keys compare with plain equality, so a row with a NULL key part never matches and goes in on
    every run; repeated rows inside one snapshot all go in. Nothing is updated or deleted. If the
    table is in buckets by these keys, only the snapshot is shuffled, not the table's history.
    """
    append_table(absent_rows(snapshot, table, keys), table)


def absent_rows(snapshot: DataFrame, table: Table, keys: Sequence[str]) -> DataFrame:
    """The rows of a snapshot whose key is not in the table."""
    spark, rows = snapshot.sparkSession, conform(snapshot, table.schema)
    if table.bucket_by:
        # Dealt like the table's buckets, so that each task adds one file to one bucket.
        table.bucketed_name(spark)
        rows = rows.repartition(table.stored_buckets(spark), *table.bucket_by)
    return rows.join(table.read(spark).select(*keys), list(keys), "left_anti")
