"""Contract reconciliation runs: the month's billing fact against the stored contract replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import previous_month_of
from tallyhouse.operators.loads import materialize, replace_table
from tallyhouse.plans import billing, reconcile
from tallyhouse.runs.payroll import PAYROLL_LOAD_SQL as _FACT_SQL
from tallyhouse.runs.payroll import RUN_DATE, _bound_sources
from tallyhouse.session import new_workspace
from tallyhouse.sources.tables import SourceFolder

TENANTS = tuple(reconcile.DEFAULT_SERVICE_CODES)


def _month_fact(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The month's billing fact of both tenants, written once to the shared checkpoint folder:
    every reconciliation stage reads it several times, and none should recompute the billing
    counts."""
    s = _bound_sources(spark, source_dir)
    fact = billing.billing_fact(s["company"], s["segment"], s["period"], s["calc"], s["payment"],
                                [previous_month_of(run_date)], billing.DEFAULT_RULES, run_date)
    return materialize(reconcile.fact_for_reconciliation(fact))


def _replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest stored reply per tenant, call and request key, written once."""
    return materialize(reconcile.latest_replies(SourceFolder(spark, source_dir)["contract_responses"]))


def _recorded_upserts(spark: SparkSession, source_dir: str):
    return reconcile.recorded_upsert_api(SourceFolder(spark, source_dir)["upsert_responses"])


def _recorded_api(spark: SparkSession, source_dir: str):
    return reconcile.recorded_contract_api(SourceFolder(spark, source_dir)["contract_responses"])


def contract_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts listed per billed tax id, in listing order."""
    return reconcile.contract_listing(_month_fact(spark, source_dir), _replies(spark, source_dir))


def service_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tenant's service code resolved to the service id used in contract items."""
    return reconcile.service_lookup(spark, _replies(spark, source_dir))


def contract_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first listed contract carrying each fact row's contract number."""
    return reconcile.contract_match(_month_fact(spark, source_dir), _replies(spark, source_dir))


def patch_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patched contract document of every updated fact row, persisted as the outbox and
    read back from it."""
    patched = reconcile.patch_contract(spark, _month_fact(spark, source_dir),
                                       _replies(spark, source_dir))
    path = f"{new_workspace(spark, 'patch')}/outbox"
    replace_table(reconcile.outbox_rows(patched), path)
    return spark.read.parquet(path).select("tenant", "cliente", "cnpj_cpf", "contrato",
                                           "n_cod_ctr", "payload")


def classify_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One outcome per fact row plus a row per unreadable listed contract."""
    return reconcile.classify_outcomes(spark, _month_fact(spark, source_dir),
                                       _replies(spark, source_dir))


def outcome_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updated and failed report rows of both tenants, written to one folder per tenant and
    report and read back."""
    path = f"{new_workspace(spark, 'reports')}/reports"
    reconcile.write_reports(reconcile.outcome_reports(classify_outcomes(spark, source_dir)), path,
                            TENANTS)
    return reconcile.read_reports(spark, path)


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant: fact rows, updated and failed report rows."""
    fact = _month_fact(spark, source_dir)
    reports = reconcile.outcome_reports(
        reconcile.classify_outcomes(spark, fact, _replies(spark, source_dir)))
    return reconcile.run_summary(fact, reports, TENANTS)


def contract_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole reconciliation for both tenants: outcomes, outbox, sends and reports."""
    root = new_workspace(spark, "reconciliation")
    return reconcile.reconcile_and_report(
        spark, _month_fact(spark, source_dir), _recorded_api(spark, source_dir), root,
        previous_month_of(RUN_DATE), upserts=_recorded_upserts(spark, source_dir),
    ).select(*reconcile.OUTCOME_COLUMNS)


def contract_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lookup the month's reconciliation makes, with the reply it got."""
    store = f"{new_workspace(spark, 'lookups')}/replies"
    return reconcile.store_lookups(
        spark, _month_fact(spark, source_dir), store, _recorded_api(spark, source_dir),
    ).select("tenant", "call", "request_key", "status_code", "body")


def contract_value_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the reconciliation would change in quantities and values, without sending anything."""
    return reconcile.value_preview(spark, _month_fact(spark, source_dir),
                                   _replies(spark, source_dir))


def stale_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts still charging the payroll service that no fact row of the month updates."""
    return reconcile.stale_contracts(spark, _month_fact(spark, source_dir),
                                     _replies(spark, source_dir))


def rest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the patched contracts to an outbox and send them until they are accepted; returns the
    receipt of every attempt."""
    root = new_workspace(spark, "upsert")
    patched = reconcile.patch_contract(spark, _month_fact(spark, source_dir),
                                       _replies(spark, source_dir))
    replace_table(reconcile.outbox_rows(patched), f"{root}/outbox")
    receipts = reconcile.send_outbox(spark, spark.read.parquet(f"{root}/outbox"),
                                     f"{root}/receipts", _recorded_upserts(spark, source_dir))
    return receipts.select("tenant", "n_cod_ctr", "attempt", "status_code", "body")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# An independent formulation of the reconciliation stages over the raw tables: the month's
# billing fact, the latest stored reply per (tenant, call, request key), then listing, service
# lookup, first match, outcomes, reports and the run summary.

_BASE_SQL = f"""
WITH fact AS (
  SELECT empresa AS tenant, cliente, cnpj AS cnpj_cpf, contrato, folhas_apuradas AS folhas
  FROM ({_FACT_SQL})),
rep AS (
  SELECT tenant, call, request_key, status_code, body,
         CASE WHEN json_valid(body) THEN body END AS doc
  FROM contract_responses
  QUALIFY row_number() OVER (PARTITION BY tenant, call, request_key ORDER BY fetched_at DESC) = 1),
codes(tenant, service_code) AS (VALUES ('firm_a', 'SRV-FOLHA-A'), ('firm_b', 'SRV-FOLHA-B')),
services AS (
  SELECT c.tenant, c.service_code,
         CASE WHEN r.status_code = 200 AND r.doc IS NOT NULL THEN TRY_CAST(json_extract_string(
              r.doc, '$.cadastros[0].intListar.nCodServ') AS BIGINT) END AS n_cod_serv
  FROM codes c LEFT JOIN rep r
    ON r.tenant = c.tenant AND r.call = 'ListarCadastroServico' AND r.request_key = c.service_code),
lists AS (
  SELECT t.tenant, t.cnpj_cpf, r.status_code, r.body, r.doc
  FROM (SELECT DISTINCT tenant, cnpj_cpf FROM fact) t
  JOIN rep r ON r.tenant = t.tenant AND r.call = 'ListarContratos' AND r.request_key = t.cnpj_cpf),
listed AS (
  SELECT tenant, cnpj_cpf, unnest(arr) AS c, generate_subscripts(arr, 1) - 1 AS pos
  FROM (SELECT tenant, cnpj_cpf, json_extract(doc, '$.contratoCadastro[*]') AS arr
        FROM lists WHERE status_code = 200 AND doc IS NOT NULL
          AND json_type(doc, '$.contratoCadastro') = 'ARRAY')),
listing AS (
  SELECT tenant, cnpj_cpf, CAST(pos AS INTEGER) AS pos,
         TRY_CAST(json_extract_string(c, '$.cabecalho.nCodCtr') AS BIGINT) AS n_cod_ctr,
         json_extract_string(c, '$.cabecalho.cNumCtr') AS c_num_ctr
  FROM listed),
details AS (
  SELECT l.*, d.status_code AS detail_status, d.body AS detail_body, d.doc AS detail_doc
  FROM listing l LEFT JOIN rep d
    ON d.tenant = l.tenant AND d.call = 'ConsultarContrato'
   AND d.request_key = CAST(l.n_cod_ctr AS VARCHAR)),
matches AS (
  SELECT tenant, cnpj_cpf, num AS contrato, min(pos) AS pos, arg_min(n_cod_ctr, pos) AS n_cod_ctr,
         arg_min(detail_doc, pos) AS matched_doc
  FROM (SELECT *, json_extract_string(detail_doc, '$.contratoCadastro.cabecalho.cNumCtr') AS num
        FROM details WHERE detail_status = 200 AND detail_doc IS NOT NULL)
  WHERE num IS NOT NULL
  GROUP BY tenant, cnpj_cpf, num),
bad_detail AS (
  SELECT DISTINCT tenant, cnpj_cpf FROM details
  WHERE detail_status = 200 AND detail_doc IS NULL),
base AS (
  SELECT f.*, l.tenant IS NOT NULL AS listed, l.status_code AS list_status, l.body AS list_body, l.doc AS list_doc,
         b.cnpj_cpf IS NOT NULL AS bad, m.n_cod_ctr, m.matched_doc, s.n_cod_serv
  FROM fact f
  LEFT JOIN lists l ON l.tenant = f.tenant AND l.cnpj_cpf = f.cnpj_cpf
  LEFT JOIN bad_detail b ON b.tenant = f.tenant AND b.cnpj_cpf = f.cnpj_cpf
  LEFT JOIN matches m ON m.tenant = f.tenant AND m.cnpj_cpf = f.cnpj_cpf
                     AND m.contrato = f.contrato
  LEFT JOIN services s ON s.tenant = f.tenant),
classified AS (
  SELECT *, CASE
    WHEN NOT listed OR n_cod_serv IS NULL THEN 'error'
    WHEN list_status IS DISTINCT FROM 200 THEN 'list_failed'
    WHEN list_doc IS NULL OR bad THEN 'error'
    WHEN n_cod_ctr IS NOT NULL AND EXISTS (
      SELECT 1 FROM (SELECT unnest(json_extract(matched_doc,
                                                '$.contratoCadastro.itensContrato[*]')) AS it)
      WHERE TRY_CAST(json_extract_string(it, '$.itemCabecalho.codServico') AS BIGINT)
            = n_cod_serv) THEN 'updated'
    WHEN n_cod_ctr IS NOT NULL THEN 'item_not_found'
    ELSE 'contract_not_found' END AS status
  FROM base),
outcomes AS (
  SELECT tenant, cliente, cnpj_cpf, contrato, folhas, status, n_cod_ctr,
         CASE WHEN status = 'list_failed' THEN list_body END AS detalhe
  FROM classified
  UNION ALL
  SELECT c.tenant, c.cliente, c.cnpj_cpf, d.c_num_ctr, CAST(NULL AS BIGINT), 'detail_failed',
         d.n_cod_ctr, d.detail_body
  FROM classified c JOIN details d ON d.tenant = c.tenant AND d.cnpj_cpf = c.cnpj_cpf
  WHERE c.status NOT IN ('list_failed', 'error')
    AND (d.detail_status IS NULL OR d.detail_status <> 200)),
reports AS (
  SELECT tenant, CASE WHEN status = 'updated' THEN 'updated' ELSE 'failed' END AS report,
         cnpj_cpf, contrato, CASE WHEN status = 'updated' THEN folhas END AS folhas,
         CASE status
           WHEN 'updated' THEN NULL
           WHEN 'list_failed' THEN detalhe
           WHEN 'detail_failed' THEN 'Não encontrado o contrato! ' || chr(10) || ' ' || detalhe
           WHEN 'contract_not_found' THEN 'Não encontrado o contrato!'
           WHEN 'item_not_found' THEN 'Não encontrado o item no contrato!' END AS detalhe,
         CASE status
           WHEN 'updated' THEN NULL
           WHEN 'list_failed' THEN 'Buscar o contrato do cliente'
           WHEN 'detail_failed' THEN 'Buscar o contrato'
           WHEN 'contract_not_found' THEN 'Buscar o contrato'
           WHEN 'item_not_found' THEN 'Buscar o item no contrato'
           ELSE 'Erro' END AS etapa
  FROM outcomes)
"""

CONTRACT_LISTING_SQL = _BASE_SQL + "SELECT tenant, cnpj_cpf, pos, n_cod_ctr, c_num_ctr FROM listing"
SERVICE_LOOKUP_SQL = _BASE_SQL + "SELECT tenant, service_code, n_cod_serv FROM services"
CONTRACT_MATCH_SQL = _BASE_SQL + """
SELECT f.tenant, f.cliente, f.cnpj_cpf, f.contrato, m.n_cod_ctr, m.pos
FROM fact f LEFT JOIN matches m
  ON m.tenant = f.tenant AND m.cnpj_cpf = f.cnpj_cpf AND m.contrato = f.contrato
"""
CLASSIFY_OUTCOMES_SQL = _BASE_SQL + "SELECT * FROM outcomes"
CONTRACT_RECONCILIATION_SQL = CLASSIFY_OUTCOMES_SQL
CONTRACT_LOOKUPS_SQL = _BASE_SQL + """,
asked AS (
  SELECT tenant, 'ListarCadastroServico' AS call, service_code AS request_key FROM codes
  WHERE tenant IN (SELECT tenant FROM fact)
  UNION SELECT tenant, 'ListarContratos', cnpj_cpf FROM fact WHERE cnpj_cpf IS NOT NULL
  UNION SELECT tenant, 'ConsultarContrato', CAST(n_cod_ctr AS VARCHAR) FROM listing
  WHERE n_cod_ctr IS NOT NULL)
SELECT a.tenant, a.call, a.request_key, r.status_code, r.body
FROM asked a LEFT JOIN rep r USING (tenant, call, request_key)
"""
CONTRACT_VALUE_PREVIEW_SQL = _BASE_SQL + """,
final AS (
  SELECT * FROM classified WHERE status = 'updated'
  QUALIFY row_number() OVER (PARTITION BY tenant, n_cod_ctr ORDER BY cliente DESC NULLS LAST,
                             cnpj_cpf DESC NULLS LAST, contrato DESC) = 1),
items AS (
  SELECT tenant, n_cod_ctr, n_cod_serv, folhas, unnest(arr) AS it,
         CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS item_pos
  FROM (SELECT *, json_extract(matched_doc, '$.contratoCadastro.itensContrato[*]') AS arr
        FROM final)),
numbers AS (
  SELECT *, TRY_CAST(json_extract_string(it, '$.itemCabecalho.quant') AS DOUBLE) AS old_quantity,
         TRY_CAST(json_extract_string(it, '$.itemCabecalho.valorUnit') AS DOUBLE) AS unit_value
  FROM items
  WHERE TRY_CAST(json_extract_string(it, '$.itemCabecalho.codServico') AS BIGINT) = n_cod_serv)
SELECT tenant, n_cod_ctr, item_pos, old_quantity, folhas AS new_quantity, unit_value,
       (folhas - old_quantity) * unit_value AS value_change
FROM numbers
"""
# Each contract gets its replies in order until one is a success or refuses it, four at most.
REST_UPSERT_SQL = _BASE_SQL + """,
sent AS (
  SELECT c.tenant, c.n_cod_ctr, CAST(a.attempt AS INTEGER) AS attempt, r.status_code, r.body
  FROM (SELECT DISTINCT tenant, n_cod_ctr FROM outcomes WHERE status = 'updated') c
  CROSS JOIN range(1, 5) a(attempt)
  LEFT JOIN (SELECT DISTINCT * FROM upsert_responses) r
    ON r.tenant = c.tenant AND r.request_key = CAST(c.n_cod_ctr AS VARCHAR)
   AND r.attempt = a.attempt)
SELECT * FROM sent s
WHERE NOT EXISTS (SELECT 1 FROM sent e WHERE e.tenant = s.tenant AND e.n_cod_ctr = s.n_cod_ctr
                  AND e.attempt < s.attempt AND e.status_code <> 429 AND e.status_code < 500)
"""
STALE_CONTRACTS_SQL = _BASE_SQL + """,
contracts AS (
  SELECT r.tenant, TRY_CAST(r.request_key AS BIGINT) AS n_cod_ctr, s.n_cod_serv,
         json_extract_string(r.doc, '$.contratoCadastro.cabecalho.cNumCtr') AS c_num_ctr,
         unnest(json_extract(r.doc, '$.contratoCadastro.itensContrato[*]')) AS it
  FROM rep r JOIN services s USING (tenant)
  WHERE r.call = 'ConsultarContrato' AND r.status_code = 200 AND r.doc IS NOT NULL),
charged AS (
  SELECT tenant, n_cod_ctr, c_num_ctr,
         coalesce(TRY_CAST(json_extract_string(it, '$.itemCabecalho.quant') AS DOUBLE), 0) AS q,
         coalesce(TRY_CAST(json_extract_string(it, '$.itemCabecalho.valorUnit') AS DOUBLE), 0) AS v
  FROM contracts
  WHERE TRY_CAST(json_extract_string(it, '$.itemCabecalho.codServico') AS BIGINT) = n_cod_serv),
every_list AS (
  SELECT tenant, request_key, TRY_CAST(json_extract_string(c, '$.cabecalho.nCodCtr') AS BIGINT) AS code
  FROM (SELECT tenant, request_key, unnest(json_extract(doc, '$.contratoCadastro[*]')) AS c FROM rep
        WHERE call = 'ListarContratos' AND status_code = 200 AND doc IS NOT NULL))
SELECT c.tenant, c.n_cod_ctr, c.c_num_ctr, sum(q) AS quantity, sum(q * v) AS monthly_value,
       (SELECT coalesce(list(DISTINCT request_key ORDER BY request_key), []) FROM every_list e
        WHERE e.tenant = c.tenant AND e.code = c.n_cod_ctr) AS tax_ids
FROM charged c
WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.status = 'updated' AND o.tenant = c.tenant
                  AND o.n_cod_ctr = c.n_cod_ctr)
GROUP BY c.tenant, c.n_cod_ctr, c.c_num_ctr HAVING sum(q) > 0
"""
OUTCOME_REPORTS_SQL = _BASE_SQL + "SELECT * FROM reports"
RUN_SUMMARY_SQL = _BASE_SQL + """
SELECT f.tenant, f.fact_rows, coalesce(r.updated, 0) AS updated, coalesce(r.failed, 0) AS failed
FROM (SELECT tenant, count(*) AS fact_rows FROM fact GROUP BY tenant) f
LEFT JOIN (SELECT tenant, count(*) FILTER (WHERE report = 'updated') AS updated,
                  count(*) FILTER (WHERE report = 'failed') AS failed
           FROM reports GROUP BY tenant) r ON r.tenant = f.tenant
"""
