"""Source snapshot runs: whole and key-range copies, a query scan and the row counts that decide
between them. The example source is the folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import new_workspace
from tallyhouse.sources.jdbc import FolderReader, partitioned_snapshot, row_counts, snapshot

# The tables that the jobs copy regularly.
COUNTED_TABLES = ("condo_register", "ledger_responses", "firm_clients", "client_attributes",
                  "client_services", "client_departments", "payroll_company", "company_segment",
                  "payroll_period", "employee_calc", "contractor_payment", "contract_responses")

# The register's distinct condominium ids as one sorted array; empty register -> empty array.
REGISTER_IDS_QUERY = """
SELECT sort_array(collect_set(CAST(id_condominio_cond AS INT))) AS ids
FROM (SELECT DISTINCT id_condominio_cond FROM condo_register)
"""


def jdbc_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the client view whole over a previous copy of another table; the copy replaces
    rows and schema."""
    reader = FolderReader(spark, source_dir)
    path = f"{new_workspace(spark, 'snapshot')}/staging/firm_clients"
    snapshot(reader, "client_services", path)
    snapshot(reader, "firm_clients", path)
    snapshot(reader, "firm_clients", path)
    return spark.read.parquet(path)


def jdbc_partitioned_snapshot(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Stage the employee-calculation table in about ``k`` row-balanced ranges of the company
    code; a company holding more than its share is read in ranges of the row id."""
    reader = FolderReader(spark, source_dir)
    path = f"{new_workspace(spark, 'snapshot')}/staging/employee_calc"
    partitioned_snapshot(reader, "employee_calc", "codigoempresa", k, path, split_column="idfpc")
    return spark.read.parquet(path)


def jdbc_query_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a query against the source: the register's distinct condominium ids, sorted."""
    return FolderReader(spark, source_dir).query(REGISTER_IDS_QUERY, ["condo_register"])


def table_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every regularly copied table and whether it is copied whole or in pages."""
    reader = FolderReader(spark, source_dir)
    return row_counts({name: reader for name in COUNTED_TABLES})


# ---------------------------------------------------------------- reference SQL (DuckDB)

JDBC_SNAPSHOT_SQL = "SELECT * FROM firm_clients"
JDBC_PARTITIONED_SNAPSHOT_SQL = "SELECT * FROM employee_calc"
JDBC_QUERY_SCAN_SQL = """
SELECT coalesce(list_sort(array_agg(DISTINCT CAST(id_condominio_cond AS INTEGER))
                FILTER (WHERE id_condominio_cond IS NOT NULL)), []::INTEGER[]) AS ids
FROM condo_register
"""
TABLE_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) >= 300000 AS paged, "
    f"CASE WHEN count(*) >= 300000 THEN CAST(ceil(count(*) / 50000.0) AS INTEGER) ELSE 1 END "
    f"AS pages FROM {name}" for name in COUNTED_TABLES)
