"""Where the employees paid in each month worked.

An employee belongs to the establishment of their latest transfer by the month's last day, and an
establishment has the name and state of its latest version by that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_force(rows: DataFrame, versions: DataFrame, keys: Sequence[str], since: str,
             values: Sequence[str]) -> DataFrame:
    """Distinct ``rows`` with the ``values`` of the latest version that began by the end of their
    ``month``; NULL where there is none. An entity has few versions, so the join stays small."""
    dated = versions.select(*keys, F.struct(since, *values).alias("version"))
    same = [rows[k] == dated[k] for k in keys]
    begun = dated[f"version.{since}"] <= F.last_day(rows["month"])
    columns = [rows[c] for c in rows.columns]
    return (rows.join(dated, [*same, begun], "left").groupBy(*columns)
            .agg(F.max("version").alias("version"))
            .select(*rows.columns, *[F.col(f"version.{v}") for v in values]))


def monthly_headcount(period: DataFrame, calc: DataFrame, transfer: DataFrame,
                      establishment: DataFrame) -> DataFrame:
    """Employees paid per company, month and establishment.

    A calculation without an employee code counts nobody. Employees without a transfer by the
    month's end are counted under a NULL establishment.
    """
    periods = (period.filter(F.col("compet").isNotNull())
               .select("codigoempresa", "codigopercalculo",
                       F.trunc("compet", "month").alias("month")).distinct())
    paid = (calc.filter(F.col("codigofunccontr").isNotNull())
            .select("codigoempresa", "codigopercalculo", "codigofunccontr")
            .join(periods, ["codigoempresa", "codigopercalculo"])
            .select("codigoempresa", "codigofunccontr", "month").distinct())
    placed = in_force(paid, transfer, ["codigoempresa", "codigofunccontr"], "datatransf",
                      ["codigoestab"])
    counts = placed.groupBy("codigoempresa", "month", "codigoestab").agg(
        F.count(F.lit(1)).alias("employees"))
    named = in_force(counts, establishment, ["codigoempresa", "codigoestab"], "datainicial",
                     ["nomeestabcompleto", "siglaestado"])
    return named.select("codigoempresa", "month", "codigoestab", "employees",
                        F.col("nomeestabcompleto").alias("establishment_name"),
                        F.col("siglaestado").alias("state"))
