"""Billing from stored employee sets: late payroll rows recount their own months only, and the
counts equal those taken from all calculations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.plans import billing, payroll
from tallyhouse.sources.jdbc import FolderReader
from tallyhouse.sources.tables import PAYROLL_TABLES

FIRST, SECOND = dt.date(2024, 3, 18), dt.date(2024, 3, 25)


class WithLateRows(FolderReader):
    """The payroll with two more employees, one with a very high code, in one period of a company.
    The rows are made up for the test."""

    late = None

    def table(self, name):
        rows = super().table(name)
        if name != "employee_calc" or self.late is None:
            return rows
        company, period = self.late
        one = rows.filter(F.col("codigopercalculo").isNotNull()).limit(1)
        codes = F.array(F.lit(32_767), F.lit(7_000_000)).cast("array<bigint>")
        changed = {"codigoempresa": F.lit(company).cast("bigint"), "codigofunccontr": F.explode(codes),
                   "codigopercalculo": F.lit(period).cast("bigint")}
        return rows.unionByName(one.select(*[changed.get(c, F.col(c)).alias(c) for c in rows.columns]))


def _counts(rows):
    return sorted(map(str, rows.select("month", *billing.GROUP_COLUMNS, "employees", "payments").collect()))


def test_late_rows_recount_their_month_only(spark, sf001, tmp_path):
    warehouse, reader = payroll.PayrollWarehouse(str(tmp_path), buckets=2), WithLateRows(spark, sf001)
    segments, read = billing.billed_segments(), warehouse.read_dimension

    def run(date):
        payroll.load_payroll_dimensions(spark, reader, PAYROLL_TABLES, warehouse, date)
        months = payroll.changed_months(spark, warehouse, date)
        payroll.refresh_employee_sets(spark, warehouse, months)
        others = [read(spark, f"dim_{name}") for name in ("company", "company_segment")]
        payments = read(spark, "dim_contractor_payment")
        found = billing.unit_counts_from_sets(
            *others, warehouse.employee_sets.read(spark), payments, every_month, segments)
        whole = billing.unit_counts_by_month(
            *others, read(spark, "dim_payroll_period"), read(spark, "dim_employee_calculation"),
            payments, every_month, segments)
        assert _counts(found) == _counts(whole)
        files = {p.name: p.parent.name for p in (tmp_path / "facts/employee_sets").glob("*/*.parquet")}
        return months, files, found.agg(F.sum("employees")).first()[0]

    periods = reader.table("payroll_period")
    every_month = billing.payroll_months(periods)
    months, files, employees = run(FIRST)
    assert len(months) > 12
    billed = reader.table("company_segment").filter("codigosegmento = 19 and datafimsegmento is null")
    late = periods.join(billed, "codigoempresa", "left_semi").filter(
        F.col("datainicialfolha") == dt.date(2023, 5, 1)).orderBy("codigoempresa").first()
    reader.late = late["codigoempresa"], late["codigopercalculo"]
    later_months, later_files, later_employees = run(SECOND)
    assert later_months == [dt.date(2023, 5, 1)] and later_employees >= employees + 2
    changed = {folder for name, folder in (files | later_files).items()
               if (name in files) != (name in later_files)}
    assert changed == {"month=2023-05-01"}


def test_employee_sets_are_merged_without_sorting(spark):
    month = dt.date(2024, 2, 1)
    codes = [0, 1, 63, 64, 64, -1, -64, 2 ** 40, None]
    calc = spark.createDataFrame([(7, 1 + n % 2, code) for n, code in enumerate(codes * 2)],
                                 "codigoempresa bigint, codigopercalculo bigint, codigofunccontr bigint")
    period = spark.createDataFrame([(7, 1, month), (7, 2, month)],
                                   "codigoempresa bigint, codigopercalculo bigint, datainicialfolha date")
    sets = billing.employee_sets(period, calc, [month])
    assert "SortAggregate" not in sets._jdf.queryExecution().executedPlan().toString()
    assert sets.agg(F.sum(F.bit_count("members"))).first()[0] == 8 - 1
