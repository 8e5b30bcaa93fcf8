"""Payroll job: stamped snapshots of the payroll tables, their dimensions, and the monthly
billing fact of both tenants.

The payroll source returns bare tuples, so every dimension binds its staged table by position
(:mod:`tallyhouse.operators.binding`). Company, segment, establishment, employee location, user
and contractor-payment dimensions are reloaded whole on each run; the period and
employee-calculation dimensions accumulate, appending only keys not yet present, so the first
version of a key is kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import as_date, previous_month_of
from tallyhouse.operators.binding import bind_by_position, layout_of
from tallyhouse.operators.loads import Table, insert_if_absent, reload_dimension, replace_slices
from tallyhouse.plans import billing
from tallyhouse.sources.jdbc import snapshot_tables
from tallyhouse.sources.tables import PAYROLL_TABLES

STAMP_COLUMN = "data_execucao"

# Source column order of each payroll table, with the columns each dimension casts.
COMPANY_LAYOUT = layout_of(
    ["codigoempresa", "marcadaguaempresa", "nomeempresa", "logotipoempresa"],
    {"marcadaguaempresa": "binary", "logotipoempresa": "binary"})

SEGMENT_LAYOUT = layout_of(
    ["codigoempresa", "seq", "datainiciosegmento", "codigoestab", "codigosegmento",
     "datafimsegmento", "observacaosegmento", "codigousuario", "datahoraalteracao"],
    {"datainiciosegmento": "date", "datafimsegmento": "date"})

ESTABLISHMENT_LAYOUT = layout_of(
    ["codigoempresa", "codigoestab", "datainicial", "nomeesta", "nomeestabcompleto",
     "nomefantasia", "apelidoestab", "codigotipolograd", "enderecoesta", "numenderesta",
     "complenderestab", "bairroenderestab", "dataalterender", "siglaestado", "codigomunic",
     "cependerestab", "dddfone", "numerofone", "dddfax", "numerofax", "caixapostal",
     "siglaestadocxp", "cepcaixapostal", "emaildpo", "email", "paginainternet", "datainicioativ",
     "dataencerativ", "sociedadecontaparticipacao", "inscricaoscp", "tipoinscr", "inscrfederal",
     "cpfrespcno", "suframa", "codigonaturjurid", "codigoativfederal", "descrativfedestab",
     "dataalterativfed", "tiporegist", "numeroregist", "dataregist", "observregist",
     "inscrestad", "codigoativestad", "descrativestestab", "inscrmunic", "codigoativmunic",
     "inscrimobiliaria", "especieestab", "inscrbancocentral", "inscrsusep",
     "descrativmunestab", "porteempresa", "inscrcvm", "codigotabferiado", "valornominalcotas",
     "caepf", "nomeauditor", "cvmauditor", "inscrfederalauditor", "capitalsocial",
     "inscrcaepf", "inscrfederalprodrural", "codigocategempresacliente", "certificado",
     "statussinczen", "tipoalteracaoesocial"],
    {"valornominalcotas": "decimal(14,2)", "capitalsocial": "decimal(14,2)",
     "codigocategempresacliente": "int"})

EMPLOYEE_LOCATION_LAYOUT = layout_of(
    ["codigoempresa", "codigofunccontr", "datatransf", "codigoestab", "classiforgan",
     "livroreg", "folhalivroreg", "fichareg", "datahoracadast", "codigomotivo", "tipoadmrais",
     "tipoadmcaged", "tipoafastsefip", "tipoafastrais", "tipoafastcaged", "tipoadm",
     "tipotransf", "indicatadm", "numeroprocesso", "tipoalteracaoesocial"])

USER_LAYOUT = layout_of(
    ["codigousuario", "nomeusuario", "nomeusuariocompl", "senhausuario", "tempotolerancia",
     "horadiaria", "custohora", "nivelusuario", "formaavisoagenda", "databaixausuario",
     "emailusuario", "filtroempresa", "perfiltareffa", "edocconsultardocsrecebidos",
     "edocintervconsultas", "edocauth", "edocdatahoraultimaconsulta", "dataalteracao",
     "habilitarchatonline", "fotousuario", "statussinczen", "aceitetermo"],
    {"custohora": "decimal(14,2)", "fotousuario": "binary"})
# Credential columns of the user table, nulled in the dimension unless the caller opts in.
USER_SECRET_COLUMNS = ("senhausuario", "edocauth")

CONTRACTOR_PAYMENT_LAYOUT = layout_of(
    ["codigoempresa", "codigoterc", "compet", "seq", "codigoestab", "classiforgan",
     "siglaestado", "codigomunic", "descrservico", "dadobanco", "modopgto", "tipoconta",
     "codigobanco", "numeroagencia", "numeroconta", "digitoconta", "numerorpa", "gpsorigem",
     "tipopagamento", "percgps", "codigoimpostogps", "variacaoimpostogps", "codigooutemp",
     "codigocentrocusto", "codigolocalctb", "origemdado", "diastrabalhados", "indopccp",
     "acressat", "datapgto", "codigoimpostoirrf", "variacaoimpostoirrf",
     "geroutransacaoesocial12001", "numerodependir", "dataemissao", "numero20", "serie5",
     "geroutransacaoesocial12101", "valororigemgps", "valordeduzirinsscarne", "faixairrf"],
    {"percgps": "decimal(5,2)", "acressat": "decimal(14,2)", "valororigemgps": "decimal(14,2)",
     "valordeduzirinsscarne": "decimal(14,2)", "faixairrf": "decimal(14,2)"})

PERIOD_LAYOUT = layout_of(
    ["codigoempresa", "codigopercalculo", "codigotipocalc", "compet", "datainicialfolha",
     "datafinalfolha", "datapgto", "tiporegratribcompl", "seq", "datapgtodiret",
     "codigoempresacompl", "codigopercalccompl", "codigoempresaagrupador",
     "codigopercalculoagrupador", "tipointegracao", "tipodctocompl", "tipoapuracaoanterior",
     "possuiparcelamento", "codigosinddissidioemp", "fechado", STAMP_COLUMN],
    {"codigosinddissidioemp": "int"})
PERIOD_KEY = ("codigoempresa", "codigopercalculo")

EMPLOYEE_CALC_LAYOUT = layout_of(
    ["codigoempresa", "codigopercalculo", "codigofunccontr", "datacargo", "dataescala",
     "datalocal", "codigoempresaimp", "datasalario", "codigosind", "datapgtofolha",
     "seqcalculo", "codigopercalcimp", "emiteenvel", "codigousuario", "datahoralcto",
     "datasindconvencao", "datafuncsindicato", "origemdado", "datasindcontrib1",
     "datasindcontrib2", "datasindcontrib3", "datasindcontrib4", "datasindcontrib5",
     "datasindcontrib6", "idfpc", "indmv", "dataescalavaletransp", "geroutransacaoesocial1200",
     "geraresocial", "geroutransacaoesocial1210", "seqfuncsalario", STAMP_COLUMN])
EMPLOYEE_CALC_KEY = ("codigoempresa", "codigopercalculo", "codigofunccontr")
# Dimensions that only grow, with the key of which the first version is kept.
ACCUMULATING_KEYS = {"dim_payroll_period": PERIOD_KEY,
                     "dim_employee_calculation": EMPLOYEE_CALC_KEY}

FACT_SCHEMA = T.StructType([
    T.StructField("empresa", T.StringType()), T.StructField("data_processamento", T.DateType()),
    T.StructField("data_inicial_folha", T.DateType()), T.StructField("cliente", T.StringType()),
    T.StructField("contrato", T.StringType()), T.StructField("cnpj", T.StringType()),
    T.StructField("folhas_apuradas", T.LongType())])
FACT_PARTITIONS = ("empresa", "data_inicial_folha")
EMPLOYEE_SET_SCHEMA = T.StructType([
    T.StructField("codigoempresa", T.LongType()), T.StructField("part", T.LongType()),
    T.StructField("members", T.LongType()), T.StructField("month", T.DateType())])
# Key of each source table for copies in key ranges, and the column that cuts its hot keys.
SOURCE_KEYS = {"payroll_company": "codigoempresa", "company_segment": "codigoempresa",
               "payroll_period": "codigoempresa", "employee_calc": "codigoempresa",
               "contractor_payment": "codigoempresa", "establishment": "codigoempresa",
               "employee_transfer": "codigoempresa", "payroll_user": "codigousuario"}
SOURCE_SPLITS = {"employee_calc": "idfpc", "employee_transfer": "codigofunccontr"}


# ---------------------------------------------------------------- snapshots and dimensions

def stamped_snapshot(source: DataFrame, processing_date: dt.date) -> DataFrame:
    """Every source row and column unchanged, plus the extraction date as the last column."""
    return source.withColumn(STAMP_COLUMN, F.lit(as_date(processing_date)))


def dim_company(staged: DataFrame) -> DataFrame:
    return bind_by_position(staged, COMPANY_LAYOUT)


def dim_company_segment(staged: DataFrame) -> DataFrame:
    return bind_by_position(staged, SEGMENT_LAYOUT)


def dim_establishment(staged: DataFrame) -> DataFrame:
    return bind_by_position(staged, ESTABLISHMENT_LAYOUT)


def dim_employee_location(staged: DataFrame) -> DataFrame:
    return bind_by_position(staged, EMPLOYEE_LOCATION_LAYOUT)


def dim_user(staged: DataFrame, keep_credentials: bool = False) -> DataFrame:
    """User dimension; password and authentication columns are NULL unless asked for."""
    bound = bind_by_position(staged, USER_LAYOUT)
    if keep_credentials:
        return bound
    return bound.select(*[
        F.lit(None).cast(bound.schema[c].dataType).alias(c) if c in USER_SECRET_COLUMNS
        else F.col(c) for c in bound.columns])


def dim_contractor_payment(staged: DataFrame) -> DataFrame:
    """Payments bound by position; five amounts become fixed-point decimals, rounded half up
    from their shortest decimal form. A value too large for its decimal is an error."""
    return bind_by_position(staged, CONTRACTOR_PAYMENT_LAYOUT)


def dim_payroll_period(stamped: DataFrame) -> DataFrame:
    """Snapshot rows of the period dimension (stamped table bound by position)."""
    return bind_by_position(stamped, PERIOD_LAYOUT)


def dim_employee_calculation(stamped: DataFrame) -> DataFrame:
    return bind_by_position(stamped, EMPLOYEE_CALC_LAYOUT)


# ---------------------------------------------------------------- warehouse layout

class PayrollWarehouse:
    """Folders of the payroll job's staging copies, dimensions and billing fact. ``buckets`` is the
    number of parts in which new accumulating dimensions are kept."""

    def __init__(self, root: str, buckets: int = 16):
        self.root = root.rstrip("/")
        self.buckets = buckets

    def staging(self, name: str) -> str:
        return f"{self.root}/staging/{name}".rstrip("/")

    def dimension(self, name: str) -> str:
        return f"{self.root}/dimensions/{name}"

    @property
    def fact(self) -> Table:
        return Table(f"{self.root}/facts/billing", FACT_SCHEMA, FACT_PARTITIONS)

    @property
    def employee_sets(self) -> Table:
        """The employees calculated per month and company (:func:`billing.employee_sets`)."""
        return Table(f"{self.root}/facts/employee_sets", EMPLOYEE_SET_SCHEMA, ("month",))

    def accumulating(self, name: str, schema: T.StructType) -> Table:
        """A dimension that only grows, in buckets by its key."""
        return Table(self.dimension(name), schema, bucket_by=ACCUMULATING_KEYS[name],
                     buckets=self.buckets)

    def read_dimension(self, spark: SparkSession, name: str) -> DataFrame:
        rows = spark.read.parquet(self.dimension(name))
        return self.accumulating(name, rows.schema).read(spark) if name in ACCUMULATING_KEYS else rows


# Source table -> (reloaded dimension, build).
RELOADED_DIMENSIONS = {
    "payroll_company": ("dim_company", dim_company),
    "company_segment": ("dim_company_segment", dim_company_segment),
    "establishment": ("dim_establishment", dim_establishment),
    "employee_transfer": ("dim_employee_location", dim_employee_location),
    "payroll_user": ("dim_user", dim_user),
    "contractor_payment": ("dim_contractor_payment", dim_contractor_payment),
}


def load_payroll_dimensions(spark: SparkSession, reader, tables: Sequence[str],
                            warehouse: PayrollWarehouse, processing_date: dt.date,
                            keep_credentials: bool = False, ranges: int = 8) -> None:
    """Stage the listed payroll tables of a source with the extraction date, then load their
    dimensions. Tables of a database are copied in about ``ranges`` parallel key ranges.

    The user dimension's password and authentication columns stay NULL unless
    ``keep_credentials`` is set.
    """
    builders = dict(RELOADED_DIMENSIONS)
    builders["payroll_user"] = ("dim_user", lambda staged: dim_user(staged, keep_credentials))
    snapshot_tables(reader, tables, warehouse.staging(""), SOURCE_KEYS, ranges, SOURCE_SPLITS,
                    {STAMP_COLUMN: F.lit(as_date(processing_date))})
    for name, (dim_name, build) in builders.items():
        if name in tables:
            dim = build(spark.read.parquet(warehouse.staging(name)))
            reload_dimension(dim, warehouse.dimension(dim_name))
    for name, dim_name, build in (
            ("payroll_period", "dim_payroll_period", dim_payroll_period),
            ("employee_calc", "dim_employee_calculation", dim_employee_calculation)):
        if name in tables:
            snapshot = build(spark.read.parquet(warehouse.staging(name)))
            insert_if_absent(snapshot, warehouse.accumulating(dim_name, snapshot.schema),
                             ACCUMULATING_KEYS[dim_name])


def changed_months(spark: SparkSession, warehouse: PayrollWarehouse,
                   processing_date: dt.date) -> list[dt.date]:
    """Months for which the run of ``processing_date`` added periods or employee calculations.
    At most as many as the payroll has months."""
    periods = warehouse.read_dimension(spark, "dim_payroll_period")
    new = F.col(STAMP_COLUMN) == F.lit(as_date(processing_date))
    touched = warehouse.read_dimension(spark, "dim_employee_calculation").filter(new) \
        .select(*PERIOD_KEY).unionByName(periods.filter(new).select(*PERIOD_KEY)).distinct()
    first = F.col("datainicialfolha")
    months = periods.join(touched, list(PERIOD_KEY)).filter(first == F.trunc(first, "month"))
    return sorted(r[0] for r in months.select(first).distinct().collect())


def refresh_employee_sets(spark: SparkSession, warehouse: PayrollWarehouse,
                          months: Sequence[dt.date]) -> None:
    """Recount the employees of the listed months; the sets of other months stay."""
    if months:
        sets = billing.employee_sets(warehouse.read_dimension(spark, "dim_payroll_period"),
                                     warehouse.read_dimension(spark, "dim_employee_calculation"),
                                     months)
        replace_slices(sets, warehouse.employee_sets, [{"month": m} for m in months])


def billing_from_dimensions(spark: SparkSession, warehouse: PayrollWarehouse,
                            months: Sequence[dt.date], rules=billing.DEFAULT_RULES,
                            processing_date: dt.date | None = None) -> DataFrame:
    """The billing fact of the listed months, from the warehouse's dimensions and employee sets."""
    read = warehouse.read_dimension
    counts = billing.unit_counts_from_sets(
        read(spark, "dim_company"), read(spark, "dim_company_segment"),
        warehouse.employee_sets.read(spark), read(spark, "dim_contractor_payment"), months,
        billing.billed_segments(rules))
    return billing.apply_rules(counts, rules, processing_date)


def load_billing(batch: DataFrame, warehouse: PayrollWarehouse, tenants: Sequence[str],
                 months: Sequence[dt.date]) -> None:
    """Replace exactly the (tenant, month) slices of the fact; other slices stay."""
    slices = [{"empresa": t, "data_inicial_folha": m} for t in tenants for m in months]
    replace_slices(batch, warehouse.fact, slices)


def run_payroll(spark: SparkSession, reader, warehouse_root: str, run_date: dt.date,
                processing_date: dt.date | None = None, rules=billing.DEFAULT_RULES,
                reconcile=None) -> DataFrame:
    """The monthly payroll job.

    Stages the payroll tables of a source (:mod:`tallyhouse.sources.jdbc`), loads every dimension,
    recounts the employees of the months that got new rows, computes both tenants' billing fact for
    the month before ``run_date`` and replaces only those (tenant, month) slices. ``reconcile``,
    when given, is called with the fact rows of the month and the warehouse root (contract
    reconciliation). Returns the fact rows of the month, read back from the fact table.
    """
    run_date = as_date(run_date)
    processing_date = as_date(processing_date) if processing_date else run_date
    month = previous_month_of(run_date)
    warehouse = PayrollWarehouse(warehouse_root)
    load_payroll_dimensions(spark, reader, PAYROLL_TABLES, warehouse, processing_date)
    refresh_employee_sets(spark, warehouse, changed_months(spark, warehouse, processing_date))
    batch = billing_from_dimensions(spark, warehouse, [month], rules, processing_date)
    load_billing(batch, warehouse, [r.tenant for r in rules], [month])
    fact = (warehouse.fact.read(spark)
            .filter(F.col("data_inicial_folha") == F.lit(month))
            .select(*billing.FACT_COLUMNS))
    if reconcile is not None:
        reconcile(fact, warehouse_root)
    return fact
