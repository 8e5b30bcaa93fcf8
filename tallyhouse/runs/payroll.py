"""Payroll and billing runs over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import previous_month_of
from tallyhouse.operators.loads import insert_if_absent, reload_dimension, replace_table
from tallyhouse.plans import billing, overview, payroll, workforce
from tallyhouse.session import new_workspace
from tallyhouse.sources.jdbc import FolderReader
from tallyhouse.sources.tables import SourceFolder

RUN_DATE = dt.date(2024, 3, 18)


def _bound_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = SourceFolder(spark, source_dir)
    return {
        "company": payroll.dim_company(src["payroll_company"]),
        "segment": payroll.dim_company_segment(src["company_segment"]),
        "period": src["payroll_period"],
        "calc": src["employee_calc"],
        "payment": src["contractor_payment"],
    }


def note_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract number and tax id read from every segment note."""
    return billing.note_fields(SourceFolder(spark, source_dir)["company_segment"])


def billing_unit_counts(spark: SparkSession, source_dir: str,
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """Distinct employees and contractor payments per billing group for the billing month."""
    s = _bound_sources(spark, source_dir)
    return billing.billing_unit_counts(s["company"], s["segment"], s["period"], s["calc"],
                                       s["payment"], previous_month_of(run_date))


def _one_tenant_fact(spark: SparkSession, source_dir: str, rule, run_date: dt.date,
                     processing_date: dt.date | None) -> DataFrame:
    s = _bound_sources(spark, source_dir)
    month = previous_month_of(run_date)
    batch = billing.billing_fact(s["company"], s["segment"], s["period"], s["calc"], s["payment"],
                                 [month], [rule], processing_date or run_date)
    warehouse = payroll.PayrollWarehouse(new_workspace(spark, "billing"))
    payroll.load_billing(batch, warehouse, [rule.tenant], [month])
    return (warehouse.fact.read(spark)
            .filter((F.col("empresa") == rule.tenant) & (F.col("data_inicial_folha") == month))
            .select(*billing.FACT_COLUMNS))


def fact_billing_total_floor(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE,
                             processing_date: dt.date | None = None) -> DataFrame:
    """firm_a's billable payslips (segment 19, at least 2 per client contract), loaded into its
    (tenant, month) slice of the fact."""
    return _one_tenant_fact(spark, source_dir, billing.FIRM_A_RULE, run_date, processing_date)


def fact_billing_branch_floor(spark: SparkSession, source_dir: str,
                              run_date: dt.date = RUN_DATE,
                              processing_date: dt.date | None = None) -> DataFrame:
    """firm_b's billable payslips (segments 14, 17, 18 with per-branch minimums)."""
    return _one_tenant_fact(spark, source_dir, billing.FIRM_B_RULE, run_date, processing_date)


def backfill_billing(spark: SparkSession, source_dir: str, warehouse_root: str) -> DataFrame:
    s = _bound_sources(spark, source_dir)
    months = billing.payroll_months(s["period"])
    batch = billing.billing_fact(s["company"], s["segment"], s["period"], s["calc"], s["payment"],
                                 months, billing.DEFAULT_RULES, None)
    warehouse = payroll.PayrollWarehouse(warehouse_root)
    payroll.load_billing(batch, warehouse, [r.tenant for r in billing.DEFAULT_RULES], months)
    return warehouse.fact.read(spark).select(*billing.FACT_COLUMNS)


def billing_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The billing fact rebuilt for every payroll month on record, both tenants, each month run
    on its own date (the 18th of the following month). One plan computes every month; the load
    replaces each (tenant, month) slice on its own."""
    return backfill_billing(spark, source_dir, new_workspace(spark, "billing-backfill"))


def billing_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month's billed units per client contract next to the month before, from the
    backfilled fact."""
    return billing.month_over_month(billing_backfill(spark, source_dir))


def replace_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the fact, then replace firm_b's February 2024 with a run processed a week later;
    every other tenant and month stays."""
    root = new_workspace(spark, "billing-replace")
    backfill_billing(spark, source_dir, root)
    s = _bound_sources(spark, source_dir)
    run_date, processed = dt.date(2024, 3, 18), dt.date(2024, 3, 25)
    month = previous_month_of(run_date)
    batch = billing.billing_fact(s["company"], s["segment"], s["period"], s["calc"], s["payment"],
                                 [month], [billing.FIRM_B_RULE], processed)
    warehouse = payroll.PayrollWarehouse(root)
    payroll.load_billing(batch, warehouse, [billing.FIRM_B_RULE.tenant], [month])
    return warehouse.fact.read(spark).select(*billing.FACT_COLUMNS)


def payroll_load(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE,
                 processing_date: dt.date | None = None) -> DataFrame:
    """The monthly payroll job: snapshots, dimensions, both tenants' billing fact, then contract
    reconciliation from the stored contract-API replies with its outcome reports."""
    from tallyhouse.plans import reconcile

    src = SourceFolder(spark, source_dir)
    api = reconcile.recorded_contract_api(src["contract_responses"])
    upserts = reconcile.recorded_upsert_api(src["upsert_responses"])

    def reconcile_month(fact: DataFrame, root: str) -> None:
        reconcile.reconcile_and_report(spark, fact, api, f"{root}/reconciliation",
                                       previous_month_of(run_date), upserts=upserts)

    return payroll.run_payroll(spark, FolderReader(spark, source_dir),
                               new_workspace(spark, "payroll"), run_date, processing_date,
                               reconcile=reconcile_month)


def stamped_snapshot(spark: SparkSession, source_dir: str,
                     processing_date: dt.date = RUN_DATE) -> DataFrame:
    """The period table staged whole with the extraction date as the last column."""
    root = new_workspace(spark, "stamped")
    source = SourceFolder(spark, source_dir)["payroll_period"]
    path = f"{root}/staging/payroll_period"
    for _ in range(2):
        replace_table(payroll.stamped_snapshot(source, processing_date), path)
    return spark.read.parquet(path)


def _reloaded_dimension(spark: SparkSession, source_dir: str, table: str, build) -> DataFrame:
    root = new_workspace(spark, "dimension")
    staged = f"{root}/staging/{table}"
    replace_table(payroll.stamped_snapshot(SourceFolder(spark, source_dir)[table], RUN_DATE),
                  staged)
    dim = build(spark.read.parquet(staged))
    path = f"{root}/dimensions/{table}"
    reload_dimension(dim, path)
    return spark.read.parquet(path)


def dim_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company dimension: code, watermark image, name and logo, bound by position."""
    return _reloaded_dimension(spark, source_dir, "payroll_company", payroll.dim_company)


def dim_company_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment memberships with start and end as dates."""
    return _reloaded_dimension(spark, source_dir, "company_segment", payroll.dim_company_segment)


def dim_contractor_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contractor payments with five amounts as fixed-point decimals."""
    return _reloaded_dimension(spark, source_dir, "contractor_payment",
                               payroll.dim_contractor_payment)


def dim_establishment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every establishment, amounts as fixed-point decimals."""
    return _reloaded_dimension(spark, source_dir, "establishment", payroll.dim_establishment)


def dim_employee_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transfer of an employee to an establishment, the first being the hiring."""
    return _reloaded_dimension(spark, source_dir, "employee_transfer",
                               payroll.dim_employee_location)


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll users without their credentials."""
    return _reloaded_dimension(spark, source_dir, "payroll_user", payroll.dim_user)


def workforce_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the workforce dimensions, then count the employees paid per month and place."""
    warehouse = payroll.PayrollWarehouse(new_workspace(spark, "workforce"))
    payroll.load_payroll_dimensions(
        spark, FolderReader(spark, source_dir),
        ("payroll_period", "employee_calc", "employee_transfer", "establishment"), warehouse,
        RUN_DATE)
    return workforce.monthly_headcount(*[
        warehouse.read_dimension(spark, name) for name in (
            "dim_payroll_period", "dim_employee_calculation", "dim_employee_location",
            "dim_establishment")])


def unbilled_payroll(spark: SparkSession, source_dir: str,
                     run_date: dt.date = RUN_DATE) -> DataFrame:
    """Companies whose payroll was processed in the billing month but that no rule charges."""
    s = _bound_sources(spark, source_dir)
    return billing.unbilled_companies(s["company"], s["segment"], s["period"], s["calc"],
                                      s["payment"], previous_month_of(run_date))


def billing_readiness(spark: SparkSession, source_dir: str,
                      run_date: dt.date = dt.date(2024, 7, 18)) -> DataFrame:
    """Billed companies whose payroll for the billing month is still open, missing or overlooked."""
    s = _bound_sources(spark, source_dir)
    return billing.billing_readiness(s["company"], s["segment"], s["period"], s["calc"],
                                     previous_month_of(run_date))


def client_overview(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Each client's services, payroll companies, employees and billed units in the billing month."""
    src, s, month = SourceFolder(spark, source_dir), _bound_sources(spark, source_dir), \
        previous_month_of(run_date)
    fact = billing.billing_fact(s["company"], s["segment"], s["period"], s["calc"], s["payment"],
                                [month], billing.DEFAULT_RULES, run_date)
    return overview.client_overview(src["firm_clients"], src["client_services"], s["company"],
                                    s["segment"], s["period"], s["calc"], fact, month)


def _accumulated_twice(spark: SparkSession, source_dir: str, table: str, build,
                       name: str) -> DataFrame:
    warehouse = payroll.PayrollWarehouse(new_workspace(spark, "accumulating"))
    snapshot = build(payroll.stamped_snapshot(SourceFolder(spark, source_dir)[table], RUN_DATE))
    target = warehouse.accumulating(name, snapshot.schema)
    for _ in range(2):
        insert_if_absent(snapshot, target, payroll.ACCUMULATING_KEYS[name])
    return target.read(spark)


def dim_payroll_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Period dimension after loading the same snapshot twice into an empty table."""
    return _accumulated_twice(spark, source_dir, "payroll_period", payroll.dim_payroll_period,
                              "dim_payroll_period")


def dim_employee_calculation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee-calculation dimension after loading the same snapshot twice."""
    return _accumulated_twice(spark, source_dir, "employee_calc",
                              payroll.dim_employee_calculation, "dim_employee_calculation")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations of the billing rules over the raw source tables, used by the tests
# to check the Spark plans. ``{months}`` is a query returning the billing months as ``m``.

_NOTE_CONTRACT_SQL = (
    "CASE WHEN strpos(observacaosegmento, ',') - 10 >= 0 THEN substring(observacaosegmento, "
    "strpos(observacaosegmento, 'Contrato:') + 9, strpos(observacaosegmento, ',') - 10) END")
_NOTE_CNPJ_SQL = "substring(observacaosegmento, strpos(observacaosegmento, 'CNPJ:') + 5)"

NOTE_FIELDS_SQL = f"""
SELECT codigoempresa, seq, observacaosegmento, {_NOTE_CONTRACT_SQL} AS contrato,
       {_NOTE_CNPJ_SQL} AS cnpj
FROM company_segment
"""

_MONTHLY_COUNTS_SQL = """
WITH months AS ({months}),
grp AS (
  SELECT s.codigoempresa, CAST(s.codigosegmento AS INTEGER) AS segmento, c.nomeempresa AS cliente,
         """ + _NOTE_CONTRACT_SQL + """ AS contrato, """ + _NOTE_CNPJ_SQL + """ AS cnpj
  FROM company_segment s JOIN payroll_company c ON c.codigoempresa = s.codigoempresa
  WHERE s.codigosegmento IN (14, 15, 17, 18, 19) AND s.datafimsegmento IS NULL),
emp AS (
  SELECT mo.m, g.segmento, g.cliente, g.contrato, g.cnpj, count(DISTINCT c.codigofunccontr) AS n
  FROM grp g CROSS JOIN months mo
  LEFT JOIN payroll_period p ON p.codigoempresa = g.codigoempresa AND p.datainicialfolha = mo.m
  LEFT JOIN employee_calc c ON c.codigoempresa = p.codigoempresa
                           AND c.codigopercalculo = p.codigopercalculo
  GROUP BY ALL),
pay AS (
  SELECT mo.m, g.segmento, g.cliente, g.contrato, g.cnpj, count(DISTINCT t.k) AS n
  FROM grp g CROSS JOIN months mo
  LEFT JOIN (SELECT codigoempresa, compet, CAST(compet AS VARCHAR) || CAST(codigoterc AS VARCHAR)
                    || CAST(seq AS VARCHAR) AS k
             FROM contractor_payment) t ON t.codigoempresa = g.codigoempresa AND t.compet = mo.m
  GROUP BY ALL),
counts AS (
  SELECT m, segmento, cliente, contrato, cnpj, CAST(sum(e) AS BIGINT) AS employees,
         CAST(sum(p) AS BIGINT) AS payments
  FROM (SELECT m, segmento, cliente, contrato, cnpj, n AS e, 0 AS p FROM emp
        UNION ALL SELECT m, segmento, cliente, contrato, cnpj, 0, n FROM pay)
  GROUP BY ALL)
"""

_ONE_MONTH = "SELECT DATE '2024-02-01' AS m"
_EVERY_MONTH = ("SELECT CAST(g AS DATE) AS m FROM (SELECT min(compet) lo, max(compet) hi "
                "FROM payroll_period), generate_series(lo, hi, INTERVAL 1 MONTH) t(g)")

BILLING_UNIT_COUNTS_SQL = _MONTHLY_COUNTS_SQL.format(months=_ONE_MONTH) + """
SELECT segmento, cliente, contrato, cnpj, employees, payments FROM counts
"""

_TOTAL_FLOOR_SELECT = """
SELECT 'firm_a' AS empresa, {processed} AS data_processamento, m AS data_inicial_folha, cliente,
       contrato, cnpj, CAST(greatest(employees + payments, 2) AS BIGINT) AS folhas_apuradas
FROM counts WHERE segmento = 19
"""
_BRANCH_FLOOR_SELECT = """
SELECT 'firm_b' AS empresa, {processed} AS data_processamento, m AS data_inicial_folha, cliente,
       contrato, cnpj,
       CAST(sum(CASE WHEN segmento = 14 THEN greatest(v, 2) WHEN segmento = 17 THEN greatest(v, 1)
                     ELSE v END) AS BIGINT) AS folhas_apuradas
FROM (SELECT m, segmento, cliente, contrato, cnpj, employees AS v FROM counts
      UNION ALL SELECT m, segmento, cliente, contrato, cnpj, payments FROM counts)
WHERE segmento IN (14, 17, 18) AND NOT (segmento = 18 AND v = 0)
GROUP BY m, cliente, contrato, cnpj
"""

FACT_BILLING_TOTAL_FLOOR_SQL = (_MONTHLY_COUNTS_SQL.format(months=_ONE_MONTH)
                                + _TOTAL_FLOOR_SELECT.format(processed="DATE '2024-03-18'"))
FACT_BILLING_BRANCH_FLOOR_SQL = (_MONTHLY_COUNTS_SQL.format(months=_ONE_MONTH)
                                 + _BRANCH_FLOOR_SELECT.format(processed="DATE '2024-03-18'"))
_OWN_RUN_DATE = "CAST(m + INTERVAL 1 MONTH + INTERVAL 17 DAY AS DATE)"
BILLING_BACKFILL_SQL = (_MONTHLY_COUNTS_SQL.format(months=_EVERY_MONTH)
                        + _TOTAL_FLOOR_SELECT.format(processed=_OWN_RUN_DATE) + " UNION ALL "
                        + _BRANCH_FLOOR_SELECT.format(processed=_OWN_RUN_DATE))
PAYROLL_LOAD_SQL = (_MONTHLY_COUNTS_SQL.format(months=_ONE_MONTH)
                    + _TOTAL_FLOOR_SELECT.format(processed="DATE '2024-03-18'") + " UNION ALL "
                    + _BRANCH_FLOOR_SELECT.format(processed="DATE '2024-03-18'"))
REPLACE_PERIOD_SQL = (
    _MONTHLY_COUNTS_SQL.format(months=_EVERY_MONTH)
    + "SELECT * FROM (" + _TOTAL_FLOOR_SELECT.format(processed=_OWN_RUN_DATE) + " UNION ALL "
    + _BRANCH_FLOOR_SELECT.format(processed=_OWN_RUN_DATE)
    + ") WHERE NOT (empresa = 'firm_b' AND data_inicial_folha = DATE '2024-02-01') UNION ALL "
    + "SELECT * FROM (" + _BRANCH_FLOOR_SELECT.format(processed="DATE '2024-03-25'")
    + ") WHERE data_inicial_folha = DATE '2024-02-01'")

# Staged and dimension copies of the payroll tables.
STAMPED_SNAPSHOT_SQL = "SELECT *, DATE '2024-03-18' AS data_execucao FROM payroll_period"
DIM_COMPANY_SQL = ("SELECT codigoempresa, marcadaguaempresa, nomeempresa, logotipoempresa "
                   "FROM payroll_company")
DIM_COMPANY_SEGMENT_SQL = """
SELECT codigoempresa, seq, CAST(datainiciosegmento AS DATE) AS datainiciosegmento, codigoestab,
       codigosegmento, CAST(datafimsegmento AS DATE) AS datafimsegmento, observacaosegmento,
       codigousuario, datahoraalteracao
FROM company_segment
"""


def _fixed_point(column: str, scale: str) -> str:
    # Round from the shortest decimal text of the double, as the dimension does.
    return f"CAST(CAST({column} AS VARCHAR) AS DECIMAL({scale})) AS {column}"


DIM_CONTRACTOR_PAYMENT_SQL = "SELECT " + ", ".join(
    _fixed_point(name, "5,2") if name == "percgps"
    else _fixed_point(name, "14,2") if cast else name
    for name, cast in payroll.CONTRACTOR_PAYMENT_LAYOUT) + " FROM contractor_payment"

DIM_ESTABLISHMENT_SQL = "SELECT " + ", ".join(
    _fixed_point(name, "14,2") if cast and cast.startswith("decimal")
    else f"CAST({name} AS INTEGER) AS {name}" if cast else name
    for name, cast in payroll.ESTABLISHMENT_LAYOUT) + " FROM establishment"
DIM_EMPLOYEE_LOCATION_SQL = "SELECT * FROM employee_transfer"
DIM_USER_SQL = """
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS senhausuario, CAST(NULL AS VARCHAR) AS edocauth,
                  CAST(CAST(custohora AS VARCHAR) AS DECIMAL(14,2)) AS custohora)
FROM payroll_user
"""

WORKFORCE_LOAD_SQL = """
WITH paid AS (
  SELECT DISTINCT c.codigoempresa, c.codigofunccontr,
         CAST(date_trunc('month', p.compet) AS DATE) AS month
  FROM employee_calc c JOIN payroll_period p USING (codigoempresa, codigopercalculo)
  WHERE p.compet IS NOT NULL AND c.codigofunccontr IS NOT NULL),
placed AS (
  SELECT *, (SELECT t.codigoestab FROM employee_transfer t
             WHERE t.codigoempresa = paid.codigoempresa
               AND t.codigofunccontr = paid.codigofunccontr
               AND t.datatransf <= last_day(paid.month)
             ORDER BY t.datatransf DESC, t.codigoestab DESC NULLS LAST LIMIT 1) AS codigoestab
  FROM paid),
counts AS (
  SELECT codigoempresa, month, codigoestab, count(*) AS employees FROM placed GROUP BY ALL)
SELECT n.codigoempresa, n.month, n.codigoestab, n.employees,
       arg_max_null(e.nomeestabcompleto, e.datainicial) AS establishment_name,
       arg_max_null(e.siglaestado, e.datainicial) AS state
FROM counts n LEFT JOIN establishment e
  ON e.codigoempresa = n.codigoempresa AND e.codigoestab = n.codigoestab
 AND e.datainicial <= last_day(n.month)
GROUP BY n.codigoempresa, n.month, n.codigoestab, n.employees
"""

UNBILLED_PAYROLL_SQL = """
WITH emp AS (
  SELECT c.codigoempresa, count(DISTINCT c.codigofunccontr) AS n
  FROM employee_calc c JOIN payroll_period p USING (codigoempresa, codigopercalculo)
  WHERE p.datainicialfolha = DATE '2024-02-01' GROUP BY 1),
pay AS (
  SELECT codigoempresa, count(DISTINCT CAST(codigoterc AS VARCHAR) || CAST(seq AS VARCHAR)) AS n
  FROM contractor_payment WHERE compet = DATE '2024-02-01' GROUP BY 1),
counted AS (
  SELECT c.codigoempresa, c.nomeempresa, coalesce(e.n, 0) AS employees,
         coalesce(p.n, 0) AS payments
  FROM payroll_company c LEFT JOIN emp e USING (codigoempresa) LEFT JOIN pay p USING (codigoempresa))
SELECT codigoempresa, nomeempresa, employees, payments,
       (SELECT coalesce(list(DISTINCT CAST(s.codigosegmento AS INTEGER)
                             ORDER BY CAST(s.codigosegmento AS INTEGER)), [])
        FROM company_segment s WHERE s.codigoempresa = counted.codigoempresa
          AND s.datafimsegmento IS NULL AND s.codigosegmento IS NOT NULL) AS open_segments,
       (SELECT CAST(max(s.datafimsegmento) AS DATE) FROM company_segment s
        WHERE s.codigoempresa = counted.codigoempresa AND s.codigosegmento IN (14, 17, 18, 19))
       AS billing_ended
FROM counted
WHERE employees + payments > 0 AND NOT EXISTS (
  SELECT 1 FROM company_segment s WHERE s.codigoempresa = counted.codigoempresa
    AND s.datafimsegmento IS NULL AND s.codigosegmento IN (14, 17, 18, 19))
"""

_PERIOD_COLUMNS = ", ".join(
    f"CAST({name} AS INTEGER) AS {name}" if name == "codigosinddissidioemp" else name
    for name, _ in payroll.PERIOD_LAYOUT if name != payroll.STAMP_COLUMN)
# Loading the snapshot twice into an empty table: every row once, rows with a NULL key twice.
DIM_PAYROLL_PERIOD_SQL = f"""
SELECT {_PERIOD_COLUMNS}, DATE '2024-03-18' AS data_execucao FROM payroll_period
UNION ALL
SELECT {_PERIOD_COLUMNS}, DATE '2024-03-18' AS data_execucao FROM payroll_period
WHERE codigoempresa IS NULL OR codigopercalculo IS NULL
"""
_CALC_COLUMNS = ", ".join(name for name, _ in payroll.EMPLOYEE_CALC_LAYOUT
                          if name != payroll.STAMP_COLUMN)
DIM_EMPLOYEE_CALCULATION_SQL = f"""
SELECT {_CALC_COLUMNS}, DATE '2024-03-18' AS data_execucao FROM employee_calc
UNION ALL
SELECT {_CALC_COLUMNS}, DATE '2024-03-18' AS data_execucao FROM employee_calc
WHERE codigoempresa IS NULL OR codigopercalculo IS NULL OR codigofunccontr IS NULL
"""

BILLING_MONTH_OVER_MONTH_SQL = """
WITH fact AS (""" + BILLING_BACKFILL_SQL + """),
ordered AS (
  SELECT *, lag(data_inicial_folha) OVER w AS prev_month, lag(folhas_apuradas) OVER w AS prev_units
  FROM fact WINDOW w AS (PARTITION BY empresa, cliente, contrato, cnpj ORDER BY data_inicial_folha))
SELECT empresa, data_inicial_folha, cliente, contrato, cnpj, folhas_apuradas,
       CASE WHEN prev_month = CAST(data_inicial_folha - INTERVAL 1 MONTH AS DATE)
            THEN prev_units END AS folhas_mes_anterior,
       folhas_apuradas - CASE WHEN prev_month = CAST(data_inicial_folha - INTERVAL 1 MONTH AS DATE)
                              THEN prev_units END AS variacao
FROM ordered
"""

BILLING_READINESS_SQL = """
WITH calculated AS (
  SELECT c.codigoempresa AS company, c.codigofunccontr AS person, p.datainicialfolha AS start,
         date_trunc('month', p.compet) = DATE '2024-06-01' AS of_month
  FROM employee_calc c JOIN payroll_period p USING (codigoempresa, codigopercalculo)),
found AS (
  SELECT e.codigoempresa, e.nomeempresa,
         (SELECT count(DISTINCT person) FROM calculated
          WHERE company = e.codigoempresa AND start = DATE '2024-06-01') AS employees,
         (SELECT count(DISTINCT person) FROM calculated
          WHERE company = e.codigoempresa AND start = DATE '2024-05-01') AS employees_before,
         (SELECT count(DISTINCT a.person) FROM calculated a
          WHERE a.company = e.codigoempresa AND a.of_month AND NOT EXISTS (
            SELECT 1 FROM calculated b WHERE b.company = a.company AND b.person = a.person
                                         AND b.start = DATE '2024-06-01')) AS overlooked,
         (SELECT count(DISTINCT codigopercalculo) FROM payroll_period p
          WHERE p.codigoempresa = e.codigoempresa AND fechado IS DISTINCT FROM 1
            AND date_trunc('month', compet) = DATE '2024-06-01') AS open_periods
  FROM payroll_company e
  WHERE codigoempresa IN (SELECT codigoempresa FROM company_segment
                          WHERE datafimsegmento IS NULL AND codigosegmento IN (14, 17, 18, 19)))
SELECT * FROM found
WHERE open_periods > 0 OR overlooked > 0 OR (employees = 0 AND employees_before > 0)
"""

CLIENT_OVERVIEW_SQL = """
WITH fact AS (""" + PAYROLL_LOAD_SQL + """),
links AS (SELECT DISTINCT idempresa, codigoquestor AS company FROM firm_clients
          WHERE codigoquestor IN (SELECT codigoempresa FROM payroll_company)),
emp AS (
  SELECT c.codigoempresa AS company, count(DISTINCT c.codigofunccontr) AS n
  FROM employee_calc c JOIN payroll_period p USING (codigoempresa, codigopercalculo)
  WHERE p.datainicialfolha = DATE '2024-02-01' GROUP BY 1),
named AS (
  SELECT s.codigoempresa AS company, CASE codigosegmento WHEN 19 THEN 'firm_a' ELSE 'firm_b' END
         AS tenant, nomeempresa AS cliente, """ + _NOTE_CONTRACT_SQL + """ AS contrato,
         """ + _NOTE_CNPJ_SQL + """ AS cnpj
  FROM company_segment s JOIN payroll_company USING (codigoempresa)
  WHERE datafimsegmento IS NULL AND codigosegmento IN (14, 17, 18, 19)),
units AS (
  SELECT idempresa, sum(folhas_apuradas) AS n
  FROM (SELECT DISTINCT l.idempresa, f.* FROM links l JOIN named n USING (company) JOIN fact f
          ON f.empresa = n.tenant AND f.cliente IS NOT DISTINCT FROM n.cliente
         AND f.contrato IS NOT DISTINCT FROM n.contrato AND f.cnpj IS NOT DISTINCT FROM n.cnpj)
  GROUP BY 1)
SELECT c.idempresa, bool_or(coalesce(c.statusativa, false)) AS active,
       (SELECT count(*) FROM links l WHERE l.idempresa = c.idempresa) AS companies,
       (SELECT count(DISTINCT idservico) FROM client_services v
        WHERE v.idempresa = c.idempresa AND ativo) AS active_services,
       CAST((SELECT coalesce(sum(e.n), 0) FROM links l JOIN emp e USING (company)
             WHERE l.idempresa = c.idempresa) AS BIGINT) AS employees,
       CAST(coalesce((SELECT n FROM units u WHERE u.idempresa = c.idempresa), 0) AS BIGINT)
         AS billed_units
FROM firm_clients c GROUP BY c.idempresa
"""
