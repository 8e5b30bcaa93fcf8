"""Client dimensions built from the firm's client views.

Each build is a projection of one staged view; the distinct dimensions compare text exactly
(case, inner and trailing spaces, accents), so one id with two spellings gives two rows, and
NULL is a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import boolean_flag, numbered_label_id, numbered_label_text
from tallyhouse.operators.numbering import number_rows


def dim_client(clients: DataFrame) -> DataFrame:
    """One row per client view row: start date as a date, head-office and active flags 0/1."""
    return clients.select(
        F.col("idempresa").alias("id_empresa"),
        F.col("codigoquestor").alias("codigo_questor"),
        F.col("razaosocial").alias("razao_social"),
        F.col("cnpj"),
        F.col("idcnae").alias("id_cnae"),
        F.col("inicioprestacaoservicos").cast("date").alias("inicio_prestacao_servicos"),
        boolean_flag("ematriz").alias("matriz"),
        F.col("inscricaoestadual").alias("inscricao_estadual"),
        boolean_flag("statusativa").alias("status_ativa"),
        F.col("idregime").alias("id_regime"))


def dim_tax_regime(clients: DataFrame) -> DataFrame:
    return clients.select(F.col("idregime").alias("id"),
                          F.col("regimedescricao").alias("descricao")).distinct()


def bridge_client_attribute(attributes: DataFrame) -> DataFrame:
    """Every attribute row of a client with the numeric group id of its group label."""
    return attributes.select(F.col("idempresa").alias("id_empresa"),
                             F.col("idcaracteristica").alias("id_caracteristica"),
                             numbered_label_id("grupocaracteristica").alias("id_grupo_caracteristica"))


def dim_attribute_group(attributes: DataFrame) -> DataFrame:
    """Distinct (group id, client, group label); the group id alone is not a key."""
    return attributes.select(numbered_label_id("grupocaracteristica").alias("id"),
                             F.col("idempresa").alias("id_empresa"),
                             numbered_label_text("grupocaracteristica").alias("descricao")).distinct()


def dim_attribute(attributes: DataFrame) -> DataFrame:
    return attributes.select(F.col("idcaracteristica").alias("id"),
                             F.col("caracteristica").alias("descricao")).distinct()


def dim_department(departments: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct department names numbered 1..n by byte order, NULL last.

    ``collation`` (such as ``"pt"``) numbers them in that locale's order instead; names stay
    distinct by their exact text either way. Names are numbered by many tasks, so the table can
    hold any number of them.
    """
    names = departments.select(F.col("departamento").alias("descricao")).distinct()
    key = F.collate("descricao", collation) if collation else F.col("descricao")
    order = [key.asc_nulls_last(), F.col("descricao").asc_nulls_last()]
    return number_rows(names, order).select((F.col("row_no") + 1).alias("id"), "descricao")


def bridge_client_service(services: DataFrame) -> DataFrame:
    return services.select(F.col("idempresa").alias("id_empresa"),
                           F.col("idservico").alias("id_servico"),
                           boolean_flag("ativo").alias("ativo"),
                           F.col("vencimento_alternativo"))


def dim_service(services: DataFrame) -> DataFrame:
    return services.select(F.col("idservico").alias("id"),
                           F.col("servico").alias("descricao")).distinct()


# Dimension name -> (staged view it reads, build).
CLIENT_DIMENSIONS = {
    "dim_client": ("firm_clients", dim_client),
    "dim_tax_regime": ("firm_clients", dim_tax_regime),
    "bridge_client_attribute": ("client_attributes", bridge_client_attribute),
    "dim_attribute_group": ("client_attributes", dim_attribute_group),
    "dim_attribute": ("client_attributes", dim_attribute),
    "dim_department": ("client_departments", dim_department),
    "bridge_client_service": ("client_services", bridge_client_service),
    "dim_service": ("client_services", dim_service),
}
