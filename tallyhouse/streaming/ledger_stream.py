"""Keep every run's staged ledger lines current while report replies stream in.

Replies arrive as Parquet files of attempts (any order, repeats allowed). Each micro-batch is
merged into two tables partitioned by run date and requested day:

* ``latest`` - per (run_date, id_condominio, dia), the latest status-200 reply by
  ``fetched_at``; a later success replaces an earlier one and a replayed row changes nothing;
* ``lines`` - the staged lines of those replies (stamping as in the batch staging).

Only the partitions that a micro-batch touches are read and rewritten, through the same
write-then-swap partition replacement the batch loads use. The merge is idempotent, so a micro-batch that is
replayed after a failure (Structured Streaming re-runs the last uncommitted batch on restart,
from its checkpoint) leaves the tables as one clean pass would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.loads import Table, materialize, replace_slices
from tallyhouse.plans.ledger import REQUEST_KEYS, non_empty_array, staged_lines

REPLY_SCHEMA = T.StructType([
    T.StructField("id_condominio", T.LongType()),
    T.StructField("dia", T.DateType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LATEST_SCHEMA = T.StructType([
    T.StructField("id_condominio", T.LongType()), T.StructField("dia", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", T.StringType()),
    T.StructField("run_date", T.DateType())])

LINES_SCHEMA = T.StructType([
    T.StructField("src_condominio", T.LongType()), T.StructField("src_dia", T.DateType()),
    T.StructField("group_pos", T.IntegerType()), T.StructField("item_pos", T.IntegerType()),
    T.StructField("id_condominio", T.IntegerType()), T.StructField("data", T.DateType()),
    *[T.StructField(n, T.StringType()) for n in ("conta", "descricao", "idplanocontas", "valor")],
    T.StructField("run_date", T.DateType())])

LINE_COLUMNS = ("run_date", "src_condominio", "src_dia", "group_pos", "item_pos", "id_condominio",
                "data", "conta", "descricao", "idplanocontas", "valor")


class ReplyStreamTables:
    """The stream's two tables, partitioned by run date and requested day, and its checkpoint."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.latest = Table(f"{self.root}/latest", LATEST_SCHEMA, ("run_date", "dia"))
        self.lines = Table(f"{self.root}/lines", LINES_SCHEMA, ("run_date", "src_dia"))
        self.checkpoint = f"{self.root}/_checkpoint"

    def read_lines(self, spark: SparkSession) -> DataFrame:
        return self.lines.read(spark).select(*LINE_COLUMNS)


def _in_pairs(df: DataFrame, pairs: list, columns: tuple[str, str]) -> DataFrame:
    """Rows whose two columns equal one of the listed pairs: a semi-join that prunes the scan's
    partitions at run time."""
    keys = df.sparkSession.createDataFrame(pairs, f"{columns[0]} date, {columns[1]} date")
    return df.join(keys, list(columns), "left_semi")


def merge_batch(batch: DataFrame, tables: ReplyStreamTables) -> None:
    """Merge one micro-batch of reply attempts into the latest-reply and lines tables.

    Both tables keep the days that the batch does not touch as they are. The lines of a touched
    day are parsed from its merged replies; a day that had lines and has none now is emptied.
    """
    spark = batch.sparkSession
    ok = batch.filter(F.col("status_code") == 200).select(
        "id_condominio", "dia", "fetched_at", "body", "run_date")
    touched = [(r["run_date"], r["dia"]) for r in ok.select("run_date", "dia").distinct().collect()]
    if not touched:
        return
    current = _in_pairs(tables.latest.read(spark), touched, ("run_date", "dia"))
    merged = latest_per_key(current.unionByName(ok), ["run_date", *REQUEST_KEYS], "fetched_at",
                            ["body"])
    merged = materialize(merged)
    replace_slices(merged, tables.latest, [{"run_date": r, "dia": d} for r, d in touched])

    filled = merged.filter(non_empty_array(F.col("body")))
    stored = _in_pairs(tables.lines.read(spark), touched, ("run_date", "src_dia"))
    days = filled.select("run_date", F.col("dia").alias("src_dia")).union(
        stored.select("run_date", "src_dia")).distinct().collect()
    # A day's lines go into few files, and into several tasks where they are many.
    lines = staged_lines(filled).hint("rebalance", "run_date", "src_dia")
    replace_slices(lines, tables.lines, [day.asDict() for day in days])


def start_reply_stream(spark: SparkSession, source: str, root: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Start the stream from ``source`` (a folder or glob of reply Parquet files) into the
    tables below ``root``. With ``available_now`` the query processes what is there and stops."""
    tables = ReplyStreamTables(root)
    reader = spark.readStream.schema(REPLY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (stream.writeStream.foreachBatch(lambda df, _: merge_batch(df, tables))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), tables


def run_reply_stream(spark: SparkSession, source: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every reply available at ``source`` and return the staged lines of all runs."""
    query, tables = start_reply_stream(spark, source, root, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return tables.read_lines(spark)
