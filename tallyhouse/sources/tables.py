"""Read the raw source tables of the warehouse from a folder of Parquet files.

Each source system table (the condominium register, the ledger replies, the client views, the
payroll tables and the stored contract-API replies) is one ``<name>.parquet`` below a folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_TABLES = ("condo_register", "ledger_responses")
CLIENT_TABLES = ("firm_clients", "client_attributes", "client_services", "client_departments")
PAYROLL_TABLES = ("payroll_company", "company_segment", "payroll_period", "employee_calc",
                  "contractor_payment")
WORKFORCE_TABLES = ("establishment", "employee_transfer", "payroll_user")
CONTRACT_TABLES = ("contract_responses", "upsert_responses")
ALL_TABLES = (LEDGER_TABLES + CLIENT_TABLES + PAYROLL_TABLES + WORKFORCE_TABLES
              + CONTRACT_TABLES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table as a lazy DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class SourceFolder:
    """A folder of source tables, read by name: ``SourceFolder(spark, path)["employee_calc"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def register_views(self, names=ALL_TABLES) -> None:
        """Register each table as a temporary view under its own name, for SQL over the sources."""
        for name in names:
            self[name].createOrReplaceTempView(name)
