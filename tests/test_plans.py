"""Physical plans: table builds run without Python, filters and column pruning reach the
scans, the largest table is read once for every tenant, and fact reads prune partitions."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import billing, clients, ledger, payroll
from tallyhouse.sources.tables import SourceFolder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark, sf001):
    return SourceFolder(spark, sf001)


def _builds(src):
    s = src
    month = dt.date(2024, 2, 1)
    return {
        "billing": billing.billing_fact(payroll.dim_company(s["payroll_company"]),
                                        payroll.dim_company_segment(s["company_segment"]),
                                        s["payroll_period"], s["employee_calc"],
                                        s["contractor_payment"], [month]),
        "dim_client": clients.dim_client(s["firm_clients"]),
        "dim_department": clients.dim_department(s["client_departments"]),
        "dim_condominium": ledger.dim_condominium(s["condo_register"]),
        "staged_lines": ledger.staged_lines(ledger.counted_replies(s["ledger_responses"],
                                                                   dt.date(2024, 4, 14))),
        "dim_contractor_payment": payroll.dim_contractor_payment(s["contractor_payment"]),
    }


def test_table_builds_run_without_python(src):
    for name, df in _builds(src).items():
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_billing_reads_the_largest_table_once_with_three_columns(src):
    plan = _plan(_builds(src)["billing"])
    scans = [line for line in plan.splitlines() if "employee_calc.parquet" in line]
    assert len(scans) == 1
    assert ("ReadSchema: struct<codigoempresa:bigint,codigopercalculo:bigint,"
            "codigofunccontr:bigint>") in scans[0]
    period = [line for line in plan.splitlines() if "payroll_period.parquet" in line]
    assert period and "EqualTo(datainicialfolha,2024-02-01)" in period[0]


def test_fact_reads_prune_partitions(spark, tmp_path):
    from tallyhouse.operators.loads import Table, replace_slices

    table = Table(str(tmp_path / "fact"), payroll.FACT_SCHEMA, payroll.FACT_PARTITIONS)
    rows = [("firm_a", dt.date(2024, 3, 18), dt.date(2024, 2, 1), "c", "1", "2", 3)]
    replace_slices(spark.createDataFrame(rows, payroll.FACT_SCHEMA), table,
                   [{"empresa": "firm_a", "data_inicial_folha": dt.date(2024, 2, 1)}])
    read = table.read(spark).filter(F.col("data_inicial_folha") == dt.date(2024, 2, 1))
    filters = re.findall(r"PartitionFilters: \[[^\]]*\]", _plan(read))
    assert len(filters) == 1 and re.search(r"data_inicial_folha#\d+ = 2024-02-01", filters[0])
