"""One view of each client across the firm's systems."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans import billing


def client_overview(clients: DataFrame, services: DataFrame, company: DataFrame, segment: DataFrame,
                    period: DataFrame, calc: DataFrame, fact: DataFrame, month: dt.date,
                    rules: Sequence = billing.DEFAULT_RULES) -> DataFrame:
    """Per client: whether it is active, its payroll companies, its active services, and the month's
    employees and billed units of its companies.

    ``fact`` holds the month's billing rows. A row that several clients share counts in full for each.
    All rows of a client are taken together, and repeated rows change nothing.
    """
    own = clients.groupBy("idempresa").agg(
        F.bool_or(F.coalesce("statusativa", F.lit(False))).alias("active"))
    used = services.filter("ativo").groupBy("idempresa").agg(
        F.count_distinct("idservico").alias("active_services"))
    links = (clients.select("idempresa", F.col("codigoquestor").alias("codigoempresa")).distinct()
             .join(company, "codigoempresa", "left_semi"))
    employees = billing.calculated_employees(period, calc, [month]).groupBy("codigoempresa").agg(
        F.count("member").alias("employees"))
    staff = links.join(employees, "codigoempresa", "left").groupBy("idempresa").agg(
        F.count("*").alias("companies"), F.sum("employees").alias("employees"))

    tenants = F.create_map(*[F.lit(value) for rule in rules for code in
                             billing.charged_segments([rule]) for value in (code, rule.tenant)])
    names = ["cliente", "contrato", "cnpj"]
    groups = billing.billing_groups(company, segment, billing.charged_segments(rules)).select(
        "codigoempresa", tenants[F.col("segmento")].alias("tenant"),
        F.struct(*names).alias("billed_as"))
    # As text, since nulls in the names count as equal.
    rows = fact.select(F.col("empresa").alias("tenant"), F.to_json(F.struct(*names)).alias("row"),
                       "folhas_apuradas")
    units = (links.join(groups, "codigoempresa")
             .select("idempresa", "tenant", F.to_json("billed_as").alias("row")).distinct()
             .join(rows, ["tenant", "row"]).groupBy("idempresa")
             .agg(F.sum("folhas_apuradas").alias("billed_units")))
    found = own.join(staff, "idempresa", "left").join(used, "idempresa", "left").join(
        units, "idempresa", "left")
    counts = ["companies", "active_services", "employees", "billed_units"]
    return found.na.fill(0, counts).select("idempresa", "active", *counts)
