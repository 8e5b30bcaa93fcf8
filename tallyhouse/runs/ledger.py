"""Ledger runs over a folder of source tables (the register and the stored report replies)."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import rolling_window_start
from tallyhouse.operators import loads
from tallyhouse.operators.loads import Table
from tallyhouse.plans import ledger
from tallyhouse.session import new_workspace
from tallyhouse.sources.rest import recorded_api
from tallyhouse.sources.tables import SourceFolder

RUN_DATE = dt.date(2024, 4, 14)
RESUME_RUN_DATE = dt.date(2024, 4, 21)
LOOKBACK_MONTHS = 1
REGISTER_PAGE_ENTRIES = 500


def _src(spark: SparkSession, source_dir: str) -> SourceFolder:
    return SourceFolder(spark, source_dir)


def _register_api(register: DataFrame) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """The register's API played from its table, and the number of pages it answers in."""
    pages = max(1, math.ceil(register.count() / REGISTER_PAGE_ENTRIES))
    page = F.pmod(F.xxhash64("id_condominio_cond"), F.lit(pages)).cast("int")
    entries = register.groupBy(page.alias("page")).agg(
        F.to_json(F.collect_list(F.struct(*register.columns))).alias("found"))
    replies = register.sparkSession.range(pages).select(F.col("id").cast("int").alias("page")) \
        .join(entries, "page", "left").select("page", F.lit(200).alias("status_code"),
                                              F.coalesce("found", F.lit("[]")).alias("body"))
    return recorded_api(replies, ["page"], carry=["run_date", "request_url"]), pages


def rest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request the condominium register and stage its entries, replacing the previous copy. Keys
    without a column of their own come as JSON text."""
    root = new_workspace(spark, "register")
    api, pages = _register_api(_src(spark, source_dir)["condo_register"])
    replies = ledger.fetch_register(spark, api, f"{root}/replies", RUN_DATE, pages=pages)
    staged = ledger.stage_register(spark, replies, f"{root}/staging/st_condominio")
    return staged.withColumn(ledger.UNDECLARED, F.to_json(ledger.UNDECLARED))


def _reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Empty and refill the table at ``path`` with ``df`` (its schema kept) and read it back."""
    table = Table(path, df.schema)
    loads.truncate_reload(df, table)
    return table.read(spark)


def dim_condominium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condominium dimension with integer ids, cleaned postal code and tax id: the register is
    staged with its declared all-text schema, then the dimension is reloaded from it."""
    root = new_workspace(spark, "condominium")
    register = _src(spark, source_dir)["condo_register"].select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ledger.REGISTER_SCHEMA.fields])
    loads.replace_table(register, f"{root}/staging/st_condominio")
    staged = spark.read.parquet(f"{root}/staging/st_condominio")
    return _reload(spark, ledger.dim_condominium(staged), f"{root}/dimensions/dim_condominio")


def ledger_request_grid(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE,
                        months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Every condominium times every day of the run's fetch window, with the request URL."""
    return ledger.request_grid(_src(spark, source_dir)["condo_register"], run_date, months)


def ledger_fetch(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The reply that counts for each request of the run, written once to the run's staging
    and read back, so later stages never recompute it."""
    replies = ledger.counted_replies(_src(spark, source_dir)["ledger_responses"], run_date)
    path = f"{new_workspace(spark, 'ledger-fetch')}/staging/counted_replies"
    loads.replace_table(replies.select("id_condominio", "dia", "fetched_at", "body"), path)
    return spark.read.parquet(path)


def ledger_resume(spark: SparkSession, source_dir: str, run_date: dt.date = RESUME_RUN_DATE,
                  months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Requests of the run still lacking a stored success, to be fetched again."""
    src = _src(spark, source_dir)
    grid = ledger.request_grid(src["condo_register"], run_date, months)
    return ledger.resume_requests(grid, src["ledger_responses"], run_date)


def ledger_failed_requests(spark: SparkSession, source_dir: str,
                           run_date: dt.date = RESUME_RUN_DATE) -> DataFrame:
    """Requests whose latest stored attempt failed, with status, error text and attempts."""
    return ledger.failed_requests(_src(spark, source_dir)["ledger_responses"], run_date)


def _lines(spark: SparkSession, source_dir: str, run_date: dt.date) -> DataFrame:
    return ledger.staged_lines(
        ledger.counted_replies(_src(spark, source_dir)["ledger_responses"], run_date))


def ledger_staging(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The run's replies flattened into staged ledger lines, replacing the staged lines of the
    run a week before."""
    path = f"{new_workspace(spark, 'ledger-staging')}/staging/st_relatorio_receita_despesa"
    for run in (run_date - dt.timedelta(days=7), run_date):
        loads.replace_table(_lines(spark, source_dir, run), path)
    return spark.read.parquet(path)


def dim_expense_account(spark: SparkSession, source_dir: str,
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """Expense codes of levels 1 and 2 with trimmed descriptions, from the run's lines; the
    dimension is emptied and refilled."""
    dim = ledger.dim_expense_account(_lines(spark, source_dir, run_date))
    return _reload(spark, dim, f"{new_workspace(spark, 'expense-account')}/dim_conta_despesa")


def fact_ledger(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE,
                months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Revenue and expense fact rows of the run's rolling window, loaded into the fact by
    replacing that window and read back from it."""
    wh = ledger.LedgerWarehouse(new_workspace(spark, "fact-ledger"))
    start = rolling_window_start(run_date, months)
    batch = ledger.fact_ledger(_lines(spark, source_dir, run_date), run_date, months)
    loads.replace_date_range(batch, wh.fact, "data", start, run_date, ledger.FACT_MONTH)
    return wh.fact.read(spark).select(*ledger.FACT_COLUMNS)


def ledger_backfill(spark: SparkSession, source_dir: str,
                    months: int = LOOKBACK_MONTHS) -> DataFrame:
    """The fact after loading every stored run in date order."""
    return ledger.fact_after_every_run(_src(spark, source_dir)["ledger_responses"], months)


def ledger_run_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report lines that each run added, dropped or corrected against the run before."""
    return ledger.run_changes(_src(spark, source_dir)["ledger_responses"])


def ledger_monthly_balance(spark: SparkSession, source_dir: str,
                           months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Revenue, expense and balance per condominium and month of the fact after every run."""
    return ledger.monthly_balance(
        ledger.fact_after_every_run(_src(spark, source_dir)["ledger_responses"], months))


def _repaired(spark: SparkSession, source_dir: str, months: int) -> tuple[DataFrame, DataFrame]:
    """The fact after every run and its repair, and the lines that the repair restored."""
    responses = _src(spark, source_dir)["ledger_responses"]
    root = new_workspace(spark, "ledger-repair")
    fact = ledger.LedgerWarehouse(root).fact
    rows = ledger.fact_after_every_run(responses, months)
    loads.replace_table(rows.withColumn(ledger.FACT_MONTH, F.trunc(F.col("data").cast("date"), "month")),
                        fact.path, fact.partition_by)
    restored = ledger.repair_fact(spark, responses, root, months)
    return fact.read(spark), restored


def ledger_repair(spark: SparkSession, source_dir: str, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Restore the lines of condominium days that a later run emptied for lack of a reply."""
    return _repaired(spark, source_dir, months)[1]


def expense_benchmark(spark: SparkSession, source_dir: str,
                      months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Each condominium's monthly expense per second-level account beside the median of its peers,
    from the repaired fact."""
    return ledger.expense_benchmark(_repaired(spark, source_dir, months)[0])


def ledger_load(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE,
                months: int = LOOKBACK_MONTHS) -> DataFrame:
    """The weekly ledger job, its requests being answered with the stored replies; returns the rows
    of the fact window."""
    src = _src(spark, source_dir)
    register_api, pages = _register_api(src["condo_register"])
    return ledger.run_ledger(spark, register_api,
                             ledger.recorded_report_api(src["ledger_responses"], run_date),
                             new_workspace(spark, "ledger"), run_date, months,
                             register_pages=pages, fetch_slices=1)


def replace_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load run 2024-04-07's fact, then replace 2024-03-14..2024-04-14 with run 2024-04-14's."""
    wh = ledger.LedgerWarehouse(new_workspace(spark, "ledger-range"))
    for run_date in (dt.date(2024, 4, 7), RUN_DATE):
        start = dt.date(2024, 3, 7) if run_date.day == 7 else dt.date(2024, 3, 14)
        batch = ledger.fact_ledger(_lines(spark, source_dir, run_date), run_date, LOOKBACK_MONTHS)
        loads.replace_date_range(batch, wh.fact, "data", start, run_date, ledger.FACT_MONTH)
    return wh.fact.read(spark).select(*ledger.FACT_COLUMNS)


def delete_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the reply store, then delete its rows whose status is not 200."""
    store = _src(spark, source_dir)["ledger_responses"]
    table = Table(f"{new_workspace(spark, 'delete')}/ledger_responses", store.schema)
    loads.replace_table(store, table.path)
    loads.delete_where(table, spark, F.col("status_code") != 200)
    return table.read(spark)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The register as staged, without fields that no column is declared for.
REST_SNAPSHOT_SQL = ("SELECT " + ", ".join(ledger.REGISTER_FIELDS)
                     + ", CAST(NULL AS VARCHAR) AS undeclared FROM condo_register")

DIM_CONDOMINIUM_SQL = r"""
SELECT CAST(id_condominio_cond AS INTEGER) AS id_condominio,
       CAST(id_planoconta_plc AS INTEGER) AS id_planoconta, st_nome_cond AS nome_condominio,
       st_fantasia_cond AS fantasia_condominio,
       CAST(nullif(regexp_replace(st_cep_cond, '\D', '', 'g'), '') AS INTEGER) AS cep_condominio,
       CAST(nullif(regexp_replace(st_cpf_cond, '\D', '', 'g'), '') AS BIGINT)
         AS cpf_cnpj_condominio,
       st_endereco_cond AS endereco_condominio, st_complemento_cond AS complemento_condominio,
       st_bairro_cond AS bairro_condominio, st_cidade_cond AS cidade_condominio,
       st_uf_uf AS uf_condominio, CAST(fl_ativo_cond AS INTEGER) AS fl_ativo
FROM condo_register
"""

LEDGER_REQUEST_GRID_SQL = """
SELECT e.id AS id_condominio, CAST(t.d AS DATE) AS dia,
       'https://condo-ledger.api.invalid/relatorio?idCondominio=' || CAST(e.id AS VARCHAR)
       || '&dtInicio=' || strftime(t.d, '%m/%d/%Y') || '&dtFim=' || strftime(t.d, '%m/%d/%Y')
       || '&agrupadoPorMes=0' AS request_url
FROM (SELECT DISTINCT CAST(id_condominio_cond AS INTEGER) AS id FROM condo_register) e,
     generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-14', INTERVAL 1 DAY) t(d)
"""

_NON_EMPTY = ("coalesce(json_array_length(CASE WHEN json_valid(body) AND json_type(CASE WHEN "
              "json_valid(body) THEN body END) = 'ARRAY' THEN body END) >= 1, false)")

_COUNTED = """
SELECT run_date, id_condominio, dia, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, id_condominio, dia
                               ORDER BY fetched_at DESC) AS rn
  FROM ledger_responses WHERE status_code = 200)
WHERE rn = 1 AND """ + _NON_EMPTY

LEDGER_FETCH_SQL = ("SELECT id_condominio, dia, fetched_at, body FROM (" + _COUNTED
                    + ") WHERE run_date = DATE '2024-04-14'")

_LINES = """
WITH counted AS (""" + _COUNTED + """),
docs AS (
  SELECT run_date, id_condominio, dia,
         from_json(body, '[{"itens":[[{"conta":"VARCHAR","descricao":"VARCHAR",
                           "idplanocontas":"VARCHAR","valor":"VARCHAR"}]]}]')[1].itens AS itens
  FROM counted),
grps AS (
  SELECT run_date, id_condominio, dia, generate_subscripts(itens, 1) - 1 AS group_pos,
         unnest(itens) AS grp
  FROM docs),
items AS (
  SELECT run_date, id_condominio, dia, group_pos, generate_subscripts(grp, 1) - 1 AS item_pos,
         unnest(grp) AS line
  FROM grps),
lines AS (
  SELECT run_date, id_condominio AS src_condominio, dia AS src_dia, CAST(group_pos AS INTEGER)
         AS group_pos, CAST(item_pos AS INTEGER) AS item_pos,
         CASE WHEN item_pos = 0 THEN CAST(id_condominio AS INTEGER) END AS id_condominio,
         CASE WHEN item_pos = 0 THEN dia END AS data,
         line.conta AS conta, line.descricao AS descricao, line.idplanocontas AS idplanocontas,
         line.valor AS valor
  FROM items)
"""

LEDGER_RUN_CHANGES_SQL = _LINES + """,
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
         FROM (SELECT DISTINCT run_date FROM ledger_responses)),
ok AS (SELECT DISTINCT run_date, id_condominio, dia FROM ledger_responses WHERE status_code = 200),
comparable AS (
  SELECT a.run_date, r.previous_run, a.id_condominio, a.dia
  FROM ok a JOIN runs r ON r.run_date = a.run_date
  JOIN ok b ON b.run_date = r.previous_run AND b.id_condominio = a.id_condominio AND b.dia = a.dia)
SELECT c.run_date, c.previous_run, CAST(c.id_condominio AS BIGINT) AS id_condominio, c.dia,
       l.conta, l.descricao, l.valor,
       count(*) FILTER (WHERE l.run_date = c.previous_run) AS lines_before,
       count(*) FILTER (WHERE l.run_date = c.run_date) AS lines_after
FROM comparable c JOIN lines l ON l.src_condominio = c.id_condominio AND l.src_dia = c.dia
                              AND l.run_date IN (c.run_date, c.previous_run)
GROUP BY ALL HAVING lines_before <> lines_after
"""

LEDGER_STAGING_SQL = _LINES + """
SELECT src_condominio, src_dia, group_pos, item_pos, id_condominio, data, conta, descricao,
       idplanocontas, valor
FROM lines WHERE run_date = DATE '2024-04-14'
"""

LEDGER_RESPONSE_STREAM_SQL = _LINES + """
SELECT run_date, src_condominio, src_dia, group_pos, item_pos, id_condominio, data, conta,
       descricao, idplanocontas, valor
FROM lines
"""


def _level(i: int) -> str:
    return f"CAST(nullif(string_split(conta, '.')[{i}], '') AS INTEGER)"


DIM_EXPENSE_ACCOUNT_SQL = _LINES + f"""
SELECT DISTINCT conta, trim(descricao) AS descricao, {_level(1)} AS conta_nivel_1,
       {_level(2)} AS conta_nivel_2
FROM lines
WHERE run_date = DATE '2024-04-14' AND {_level(1)} = 2 AND {_level(3)} IS NULL
"""

_FACT_COLUMNS_SQL = (
    "CAST(id_condominio AS INTEGER) AS id_condominio, CAST(data AS TIMESTAMP) AS data, "
    "CAST(idplanocontas AS INTEGER) AS id_planoconta, conta AS id_conta, "
    + ", ".join(f"{_level(i)} AS conta_nivel_{i}" for i in range(1, 7))
    + ", trim(descricao) AS descricao, CAST(valor AS DECIMAL(38,10)) AS valor")


def _fact_of_run(run_date: str, start: str) -> str:
    return (f"SELECT {_FACT_COLUMNS_SQL} FROM lines WHERE run_date = DATE '{run_date}' "
            f"AND data IS NOT NULL AND data BETWEEN DATE '{start}' AND DATE '{run_date}'")


FACT_LEDGER_SQL = _LINES + _fact_of_run("2024-04-14", "2024-03-14")
LEDGER_LOAD_SQL = FACT_LEDGER_SQL

LEDGER_BACKFILL_SQL = _LINES + f"""
SELECT {_FACT_COLUMNS_SQL} FROM lines l
WHERE data IS NOT NULL
  AND data BETWEEN CAST(run_date - INTERVAL 1 MONTH AS DATE) AND run_date
  AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT run_date AS r FROM ledger_responses) later
                  WHERE later.r > l.run_date
                    AND l.data BETWEEN CAST(later.r - INTERVAL 1 MONTH AS DATE) AND later.r)
"""

_REPAIR = """,
owners AS (
  SELECT CAST(d AS DATE) AS day, max(r) AS owner
  FROM (SELECT DISTINCT run_date AS r FROM ledger_responses) runs,
       generate_series(CAST(r - INTERVAL 1 MONTH AS TIMESTAMP), CAST(r AS TIMESTAMP),
                       INTERVAL 1 DAY) t(d)
  GROUP BY ALL),
sources AS (
  SELECT l.id_condominio AS id, o.day, max(l.run_date) AS run
  FROM ledger_responses l JOIN owners o ON l.dia = o.day
  WHERE l.status_code = 200 AND l.run_date <= o.owner
  GROUP BY l.id_condominio, o.day, o.owner HAVING max(l.run_date) < o.owner)
"""
LEDGER_REPAIR_SQL = _LINES + _REPAIR + f"""
SELECT {_FACT_COLUMNS_SQL}, run_date AS restored_from
FROM lines l JOIN sources s ON s.id = l.src_condominio AND s.day = l.src_dia AND s.run = l.run_date
WHERE data IS NOT NULL
"""
EXPENSE_BENCHMARK_SQL = f"""
WITH fact AS (SELECT * FROM ({LEDGER_BACKFILL_SQL})
              UNION ALL SELECT * EXCLUDE (restored_from) FROM ({LEDGER_REPAIR_SQL})),
amounts AS (
  SELECT id_condominio, CAST(date_trunc('month', data) AS DATE) AS month,
         regexp_extract(id_conta, '^[^.]*[.][^.]+') AS account,
         CAST(sum(coalesce(valor, 0)) AS DECIMAL(38,10)) AS amount
  FROM fact WHERE conta_nivel_1 = 2 AND regexp_matches(id_conta, '^[^.]*[.][^.]')
  GROUP BY ALL)
SELECT id_condominio, month, account, amount, count(*) OVER same AS peers,
       median(CAST(amount AS DOUBLE)) OVER same AS peer_median
FROM amounts WINDOW same AS (PARTITION BY month, account)
"""

REPLACE_DATE_RANGE_SQL = _LINES + "SELECT * FROM (" + _fact_of_run("2024-04-07", "2024-03-07") + """
) WHERE NOT (data BETWEEN TIMESTAMP '2024-03-14' AND TIMESTAMP '2024-04-14') OR data IS NULL
UNION ALL """ + _fact_of_run("2024-04-14", "2024-03-14")

LEDGER_RESUME_SQL = """
WITH grid AS (
  SELECT e.id AS id_condominio, CAST(t.d AS DATE) AS dia,
         'https://condo-ledger.api.invalid/relatorio?idCondominio=' || CAST(e.id AS VARCHAR)
         || '&dtInicio=' || strftime(t.d, '%m/%d/%Y') || '&dtFim=' || strftime(t.d, '%m/%d/%Y')
         || '&agrupadoPorMes=0' AS request_url
  FROM (SELECT DISTINCT CAST(id_condominio_cond AS INTEGER) AS id FROM condo_register) e,
       generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-21', INTERVAL 1 DAY) t(d)),
run AS (SELECT * FROM ledger_responses WHERE run_date = DATE '2024-04-21')
SELECT g.id_condominio, g.dia, g.request_url,
       CAST((SELECT count(DISTINCT r.fetched_at) FROM run r
             WHERE r.id_condominio = g.id_condominio AND r.dia = g.dia) AS BIGINT) AS attempts
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM run r WHERE r.id_condominio = g.id_condominio AND r.dia = g.dia
                  AND r.status_code = 200)
"""

LEDGER_FAILED_REQUESTS_SQL = """
WITH run AS (SELECT * FROM ledger_responses WHERE run_date = DATE '2024-04-21'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id_condominio, dia ORDER BY fetched_at DESC)
                     AS rn FROM run)
SELECT r.id_condominio, r.dia, r.fetched_at, r.status_code, r.body,
       CAST((SELECT count(DISTINCT x.fetched_at) FROM run x
             WHERE x.id_condominio = r.id_condominio AND x.dia = r.dia) AS BIGINT) AS attempts
FROM ranked r
WHERE rn = 1 AND (status_code IS NULL OR status_code <> 200)
"""

DELETE_WHERE_SQL = ("SELECT * FROM ledger_responses "
                    "WHERE NOT coalesce(status_code <> 200, false)")


def ledger_response_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the stored replies into every run's staged lines, then read them back."""
    from tallyhouse.streaming.ledger_stream import run_reply_stream

    source = f"{source_dir.rstrip('/')}/ledger_responses.parq[u]et"
    return run_reply_stream(spark, source, new_workspace(spark, "ledger-stream"))

LEDGER_MONTHLY_BALANCE_SQL = """
WITH fact AS (""" + LEDGER_BACKFILL_SQL + """)
SELECT id_condominio, CAST(date_trunc('month', data) AS DATE) AS mes,
       CAST(coalesce(sum(valor) FILTER (WHERE conta_nivel_1 = 1), 0) AS DECIMAL(38,10)) AS receitas,
       CAST(coalesce(sum(valor) FILTER (WHERE conta_nivel_1 = 2), 0) AS DECIMAL(38,10)) AS despesas,
       CAST(coalesce(sum(valor) FILTER (WHERE conta_nivel_1 IS NULL OR conta_nivel_1 NOT IN (1, 2)),
                     0) AS DECIMAL(38,10)) AS outras,
       CAST(coalesce(sum(valor) FILTER (WHERE conta_nivel_1 = 1), 0)
            - coalesce(sum(valor) FILTER (WHERE conta_nivel_1 = 2), 0) AS DECIMAL(38,10)) AS saldo,
       count(*) AS linhas
FROM fact GROUP BY ALL
"""
