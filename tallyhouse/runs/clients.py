"""Client-job runs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.loads import reload_dimension, replace_table
from tallyhouse.plans import clients
from tallyhouse.session import new_workspace
from tallyhouse.sources.jdbc import FolderReader, snapshot_tables
from tallyhouse.sources.tables import CLIENT_TABLES, SourceFolder

# Key column of each client view used for key-range reads of large views.
CLIENT_KEYS = {name: "idempresa" for name in CLIENT_TABLES}


def run_clients(spark: SparkSession, reader, tables, warehouse_root: str,
                ranges: int = 8) -> dict[str, str]:
    """The client job: stage every listed view in ``ranges`` key ranges, then reload the eight
    dimensions from them.

    Returns the folder of each dimension. A rerun on unchanged sources rebuilds identical
    tables, since every load empties and refills its table.
    """
    staged = snapshot_tables(reader, tables, f"{warehouse_root}/staging", CLIENT_KEYS, ranges)
    out = {}
    for dim_name, (view, build) in clients.CLIENT_DIMENSIONS.items():
        if view not in staged:
            continue
        dim = build(spark.read.parquet(staged[view]))
        path = f"{warehouse_root}/dimensions/{dim_name}"
        reload_dimension(dim, path)
        out[dim_name] = path
    return out


def clients_load(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Run the client job and return the client dimension it loaded."""
    root = warehouse_root or new_workspace(spark, "clients")
    paths = run_clients(spark, FolderReader(spark, source_dir), CLIENT_TABLES, root)
    return spark.read.parquet(paths["dim_client"])


def _dimension(spark: SparkSession, source_dir: str, dim_name: str) -> DataFrame:
    """Stage the dimension's view, reload the dimension from the staged copy (empty and refill,
    declared schema kept) and read it back."""
    view, build = clients.CLIENT_DIMENSIONS[dim_name]
    root = new_workspace(spark, dim_name)
    staged = f"{root}/staging/{view}"
    replace_table(SourceFolder(spark, source_dir)[view], staged)
    dim = build(spark.read.parquet(staged))
    path = f"{root}/dimensions/{dim_name}"
    reload_dimension(dim, path)
    return spark.read.parquet(path)


def dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client dimension: start date as a date, head-office and active flags as 0/1."""
    return _dimension(spark, source_dir, "dim_client")


def dim_tax_regime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct regime id and description pairs."""
    return _dimension(spark, source_dir, "dim_tax_regime")


def bridge_client_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every attribute row of a client with its numeric group id."""
    return _dimension(spark, source_dir, "bridge_client_attribute")


def dim_attribute_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct group id, client and group label."""
    return _dimension(spark, source_dir, "dim_attribute_group")


def dim_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct attribute id and description pairs."""
    return _dimension(spark, source_dir, "dim_attribute")


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct department names numbered 1..n in byte order, NULL last."""
    return _dimension(spark, source_dir, "dim_department")


def bridge_client_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every service row of a client with its active flag as 0/1."""
    return _dimension(spark, source_dir, "bridge_client_service")


def dim_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct service id and description pairs."""
    return _dimension(spark, source_dir, "dim_service")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIM_CLIENT_SQL = """
SELECT idempresa AS id_empresa, codigoquestor AS codigo_questor, razaosocial AS razao_social, cnpj,
       idcnae AS id_cnae, CAST(inicioprestacaoservicos AS DATE) AS inicio_prestacao_servicos,
       CASE WHEN ematriz THEN 1 ELSE 0 END AS matriz, inscricaoestadual AS inscricao_estadual,
       CASE WHEN statusativa THEN 1 ELSE 0 END AS status_ativa, idregime AS id_regime
FROM firm_clients
"""
CLIENTS_LOAD_SQL = DIM_CLIENT_SQL
DIM_TAX_REGIME_SQL = "SELECT DISTINCT idregime AS id, regimedescricao AS descricao FROM firm_clients"
BRIDGE_CLIENT_ATTRIBUTE_SQL = """
SELECT idempresa AS id_empresa, idcaracteristica AS id_caracteristica,
       CAST(split_part(grupocaracteristica, '.', 1) AS SMALLINT) AS id_grupo_caracteristica
FROM client_attributes
"""
DIM_ATTRIBUTE_GROUP_SQL = """
SELECT DISTINCT CAST(split_part(grupocaracteristica, '.', 1) AS SMALLINT) AS id,
       idempresa AS id_empresa,
       trim(CASE WHEN strpos(grupocaracteristica, '.') > 0
                 THEN substring(grupocaracteristica, strpos(grupocaracteristica, '.') + 1)
                 ELSE grupocaracteristica END) AS descricao
FROM client_attributes
"""
DIM_ATTRIBUTE_SQL = ("SELECT DISTINCT idcaracteristica AS id, caracteristica AS descricao "
                     "FROM client_attributes")
DIM_DEPARTMENT_SQL = """
SELECT row_number() OVER (ORDER BY descricao ASC NULLS LAST) AS id, descricao
FROM (SELECT DISTINCT departamento AS descricao FROM client_departments)
"""
BRIDGE_CLIENT_SERVICE_SQL = """
SELECT idempresa AS id_empresa, idservico AS id_servico, CASE WHEN ativo THEN 1 ELSE 0 END AS ativo,
       vencimento_alternativo
FROM client_services
"""
DIM_SERVICE_SQL = "SELECT DISTINCT idservico AS id, servico AS descricao FROM client_services"
