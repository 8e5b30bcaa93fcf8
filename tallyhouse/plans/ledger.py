"""Weekly ledger job: condominium register, daily revenue/expense replies, expense-account
dimension and the rolling-window revenue/expense fact.

For run date ``R`` and look-back ``N`` months:

* the fetch window runs from the first of ``R``'s month minus ``N`` months to ``R``; every
  condominium is requested once per day of it (the request grid);
* the job requests the register itself, then the report of every request in its grid; what fails
  but may still succeed is asked for again;
* replies are stored per attempt; the one that counts for a request is its latest status-200
  reply, used when its body is a non-empty JSON array;
* each reply's ``body[0].itens`` is a list of lists of account lines; only the first line of each
  inner list is stamped with the day and condominium (the others reach the account dimension but
  never the fact);
* the fact window runs from ``R`` minus ``N`` calendar months to ``R`` and is replaced whole on
  every run.

All steps are DataFrame expressions: JSON is parsed with ``from_json`` into arrays and exploded
with their positions, so no Python runs per line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.codes import account_level, account_levels, document_number
from tallyhouse.functions.dates import (as_date, calendar_days, fetch_window_start,
                                        request_date_text, rolling_window_start)
from tallyhouse.functions.text import trim_spaces
from tallyhouse.operators.latest import latest_per_key

REGISTER_FIELDS = ("id_condominio_cond", "id_planoconta_plc", "st_nome_cond", "st_fantasia_cond",
                   "st_cep_cond", "st_cpf_cond", "st_endereco_cond", "st_complemento_cond",
                   "st_bairro_cond", "st_cidade_cond", "st_uf_uf", "fl_ativo_cond",
                   "dt_cadastro_cond")
# The register reply is read with a declared all-text schema.
REGISTER_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in REGISTER_FIELDS])

LINE_FIELDS = ("conta", "descricao", "idplanocontas", "valor")
LINE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in LINE_FIELDS])
# A daily report reply: [{"itens": [[line, ...], ...], ...}, ...]; unknown fields are ignored.
REPORT_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("itens", T.ArrayType(T.ArrayType(LINE_SCHEMA)))]))

FACT_SCHEMA = T.StructType([
    T.StructField("id_condominio", T.IntegerType()),
    T.StructField("data", T.TimestampNTZType()),
    T.StructField("id_planoconta", T.IntegerType()),
    T.StructField("id_conta", T.StringType()),
    *[T.StructField(f"conta_nivel_{i}", T.IntegerType()) for i in range(1, 7)],
    T.StructField("descricao", T.StringType()),
    T.StructField("valor", T.DecimalType(38, 10)),
])
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
FACT_MONTH = "data_mes"
REQUEST_KEYS = ("id_condominio", "dia")
DEFAULT_BASE_URL = "https://condo-ledger.api.invalid/relatorio?"
DEFAULT_REGISTER_URL = "https://condo-ledger.api.invalid/condominios"
# Holds the keys of a register entry that have no column of their own.
UNDECLARED = "undeclared"
REGISTER_REPLY_SCHEMA = "run_date date, page int, request_url string, fetched_at timestamp_ntz, " \
                        "status_code int, body string"
REPLY_SCHEMA = "id_condominio bigint, dia date, run_date date, request_url string, " \
               "fetched_at timestamp_ntz, status_code int, body string"


# ---------------------------------------------------------------- register

def register_from_reply(replies: DataFrame, body: str = "body") -> DataFrame:
    """Rows of the register's replies (JSON arrays of objects): the declared keys as text, whatever
    their JSON type, and all other keys together in the variant ``undeclared`` (null if none).

    A body that is no JSON is an error, as its entries would be missing from the register."""
    entry = F.col("entry")
    other = F.map_filter(entry, lambda key, _: ~key.isin(*REGISTER_FIELDS))
    return _entries(replies, body).select(
        *[F.try_variant_get(entry[name], "$", "string").alias(name) for name in REGISTER_FIELDS],
        F.when(F.size(other) > 0, F.to_variant_object(other)).alias(UNDECLARED))


def register_keys(replies: DataFrame, body: str = "body") -> DataFrame:
    """The keys found in the register's replies: ``key, types, entries, declared``. Shows at a glance
    which fields the API has added, and which it no longer sends."""
    found = _entries(replies, body).select(F.explode("entry").alias("key", "value"))
    return found.groupBy("key").agg(
        F.schema_of_variant_agg("value").alias("types"), F.count("*").alias("entries")).withColumn(
        "declared", F.col("key").isin(*REGISTER_FIELDS))


def _entries(replies: DataFrame, body: str) -> DataFrame:
    parsed = F.variant_get(F.parse_json(body), "$", "array<map<string,variant>>")
    return replies.select(F.explode(parsed).alias("entry"))


def fetch_register(spark: SparkSession, api: Callable[[DataFrame], DataFrame], store_path: str,
                   run_date: dt.date, url: str = DEFAULT_REGISTER_URL, pages: int = 1,
                   rounds: int = 4, pause: float = 0.0) -> DataFrame:
    """Request the register for a run and return its replies, one per page.

    Every attempt is stored, so a rerun asks only for the pages it lacks. A page that never succeeds
    ends the run: a part of the register must not replace the whole."""
    from tallyhouse.operators.loads import Table
    from tallyhouse.sources.rest import send_in_rounds

    run_date = as_date(run_date)
    address = F.concat(F.lit(f"{url}?pagina="), F.col("id") + 1) if pages > 1 else F.lit(url)
    requests = spark.range(pages).select(F.lit(run_date).alias("run_date"),
                                         F.col("id").cast("int").alias("page"),
                                         address.alias("request_url"))
    store = Table(store_path, spark.createDataFrame([], REGISTER_REPLY_SCHEMA).schema)
    send_in_rounds(requests, api, store, ["run_date", "page"], rounds, pause=pause)
    replies = store.read(spark).filter((F.col("run_date") == F.lit(run_date))
                                       & (F.col("status_code") == 200))
    found = latest_per_key(replies, ["page"], "fetched_at", ["body"])
    if found.count() < pages:
        raise ValueError(f"the register's reply for {run_date} is incomplete; see {store_path}")
    return found


def stage_register(spark: SparkSession, replies: DataFrame, staging_path: str,
                   body: str = "body") -> DataFrame:
    """Replace the register's staging table with the entries of its reply bodies and return the
    staged rows read back. Each reply row is one JSON array, such as one page of the listing."""
    from tallyhouse.operators.loads import replace_table

    replace_table(register_from_reply(replies, body), staging_path)
    return spark.read.parquet(staging_path)


def dim_condominium(register: DataFrame) -> DataFrame:
    """One row per register entry: integer ids and flag, cleaned postal code and tax id."""
    return register.select(
        F.col("id_condominio_cond").cast("int").alias("id_condominio"),
        F.col("id_planoconta_plc").cast("int").alias("id_planoconta"),
        F.col("st_nome_cond").alias("nome_condominio"),
        F.col("st_fantasia_cond").alias("fantasia_condominio"),
        document_number("st_cep_cond", "-", "int").alias("cep_condominio"),
        document_number("st_cpf_cond", "-/.", "bigint").alias("cpf_cnpj_condominio"),
        F.col("st_endereco_cond").alias("endereco_condominio"),
        F.col("st_complemento_cond").alias("complemento_condominio"),
        F.col("st_bairro_cond").alias("bairro_condominio"),
        F.col("st_cidade_cond").alias("cidade_condominio"),
        F.col("st_uf_uf").alias("uf_condominio"),
        F.col("fl_ativo_cond").cast("int").alias("fl_ativo"))


def condominium_ids(register: DataFrame) -> DataFrame:
    return (register.select(F.col("id_condominio_cond").cast("int").alias("id_condominio"))
            .filter(F.col("id_condominio").isNotNull()).distinct())


def distinct_ids(register: DataFrame) -> DataFrame:
    """The register's distinct condominium ids as one ascending array (empty when none).

    The array holds one entry per condominium of the register, so its size is bounded by the
    register, not by the ledger; the request grid itself uses :func:`condominium_ids` rows and
    never this array."""
    ids = condominium_ids(register)
    return ids.agg(F.sort_array(F.collect_list("id_condominio")).alias("ids"))


# ---------------------------------------------------------------- requests and replies

def request_grid(register: DataFrame, run_date: dt.date, months: int,
                 base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every condominium times every day of the fetch window, with its request URL.

    The days come from exploding a date sequence on each entity row, so the grid is built in
    parallel from the entities with no join.
    """
    run_date = as_date(run_date)
    start = fetch_window_start(run_date, months)
    day = F.col("dia")
    text = request_date_text(day)
    url = F.concat(F.lit(base_url), F.lit("idCondominio="), F.col("id_condominio").cast("string"),
                   F.lit("&dtInicio="), text, F.lit("&dtFim="), text,
                   F.lit("&agrupadoPorMes=0"))
    return (condominium_ids(register)
            .select("id_condominio",
                    F.explode(calendar_days(F.lit(start), F.lit(run_date))).alias("dia"))
            .select("id_condominio", "dia", url.alias("request_url")))


def _run(responses: DataFrame, run_date: dt.date) -> DataFrame:
    return responses.filter(F.col("run_date") == F.lit(as_date(run_date)))


def non_empty_array(body) -> F.Column:
    """True when the text is a JSON array with at least one element."""
    return F.coalesce(F.json_array_length(body) >= 1, F.lit(False))


def counted_replies(responses: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """The reply that counts per request: its latest status-200 reply, kept when the body is a
    non-empty JSON array. With ``run_date`` None, every run's requests (keyed by run date)."""
    rows = responses if run_date is None else _run(responses, run_date)
    keys = list(REQUEST_KEYS) if run_date is not None else ["run_date", *REQUEST_KEYS]
    latest = latest_per_key(rows.filter(F.col("status_code") == 200), keys, "fetched_at",
                            ["body"])
    return latest.filter(non_empty_array(F.col("body")))


def recorded_report_api(responses: DataFrame, run_date: dt.date) -> Callable[[DataFrame], DataFrame]:
    """The daily reports played from a run's stored replies: the first time a report is requested it
    gets its first reply, and so on."""
    from tallyhouse.sources.rest import recorded_api

    # A window over the few attempts of one request; replies stored twice are one.
    attempts = Window.partitionBy(*REQUEST_KEYS).orderBy("fetched_at")
    replies = _run(responses, run_date).select(
        F.col("id_condominio").cast("int").alias("id_condominio"), "dia", "fetched_at",
        "status_code", "body").dropDuplicates([*REQUEST_KEYS, "fetched_at"])
    return recorded_api(replies.withColumn("attempt", F.row_number().over(attempts)),
                        [*REQUEST_KEYS, "attempt"], carry=["request_url"])


def resume_requests(grid: DataFrame, responses: DataFrame, run_date: dt.date) -> DataFrame:
    """Grid requests of the run with no stored status-200 reply (of any body), with the number
    of attempts stored so far. Replies of other run dates never count."""
    rows = _run(responses, run_date).select(
        F.col("id_condominio").cast("int").alias("id_condominio"), "dia", "fetched_at",
        "status_code")
    per_request = rows.groupBy(*REQUEST_KEYS).agg(
        F.count_distinct("fetched_at").alias("attempts"),
        F.bool_or(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("done"))
    return (grid.join(per_request, list(REQUEST_KEYS), "left")
            .filter(~F.coalesce(F.col("done"), F.lit(False)))
            .select("id_condominio", "dia", "request_url",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def failed_requests(responses: DataFrame, run_date: dt.date) -> DataFrame:
    """Requests of the run whose latest stored attempt failed (non-200 or transport error)."""
    latest = latest_per_key(_run(responses, run_date), list(REQUEST_KEYS), "fetched_at",
                            ["status_code", "body"], attempts="attempts")
    status = F.col("status_code")
    return (latest.filter(status.isNull() | (status != 200))
            .select("id_condominio", "dia", "fetched_at", "status_code", "body",
                    F.col("attempts").cast("bigint")))


# ---------------------------------------------------------------- staged lines

def staged_lines(replies: DataFrame, stamp_all: bool = False) -> DataFrame:
    """Flatten counted replies into ledger lines with their positions.

    Day and condominium are stamped on the first line of each inner list only, as the source
    job did; ``stamp_all=True`` stamps every line instead. A ``run_date`` column, when present,
    is carried through.
    """
    carry = ["run_date"] if "run_date" in replies.columns else []
    parsed = replies.select(*carry, F.col("id_condominio").alias("src_condominio"),
                            F.col("dia").alias("src_dia"),
                            F.get(F.from_json("body", REPORT_SCHEMA), 0)["itens"].alias("itens"))
    groups = parsed.select(*carry, "src_condominio", "src_dia",
                           F.posexplode("itens").alias("group_pos", "grp"))
    lines = groups.select(*carry, "src_condominio", "src_dia", "group_pos",
                          F.posexplode("grp").alias("item_pos", "line"))
    stamped = F.lit(True) if stamp_all else (F.col("item_pos") == 0)
    return lines.select(
        *carry,
        F.col("src_condominio").cast("bigint").alias("src_condominio"),
        "src_dia",
        F.col("group_pos").cast("int"), F.col("item_pos").cast("int"),
        F.when(stamped, F.col("src_condominio").cast("int")).alias("id_condominio"),
        F.when(stamped, F.col("src_dia")).alias("data"),
        *[F.col(f"line.{f}").alias(f) for f in LINE_FIELDS])


def dim_expense_account(lines: DataFrame) -> DataFrame:
    """Distinct top-level (``2``) and second-level (``2.x``) expense codes with trimmed
    descriptions, from every staged line (stamped or not)."""
    code = F.col("conta")
    return (lines
            .filter((account_level(code, 1) == 2) & account_level(code, 3).isNull())
            .select("conta", trim_spaces("descricao").alias("descricao"),
                    account_level(code, 1).alias("conta_nivel_1"),
                    account_level(code, 2).alias("conta_nivel_2"))
            .distinct())


def fact_rows(lines: DataFrame) -> DataFrame:
    """Fact columns of stamped lines: six account levels, trimmed description, exact amount."""
    return lines.select(
        *(["run_date"] if "run_date" in lines.columns else []),
        F.col("id_condominio").cast("int").alias("id_condominio"),
        F.col("data").cast("timestamp_ntz").alias("data"),
        F.col("idplanocontas").cast("int").alias("id_planoconta"),
        F.col("conta").alias("id_conta"),
        *account_levels("conta"),
        trim_spaces("descricao").alias("descricao"),
        F.col("valor").cast("decimal(38,10)").alias("valor"))


def fact_ledger(lines: DataFrame, run_date: dt.date, months: int) -> DataFrame:
    """One fact row per stamped line dated within ``[R - N months, R]``; nothing is merged."""
    run_date = as_date(run_date)
    start = rolling_window_start(run_date, months)
    dated = lines.filter(F.col("data").isNotNull()
                         & F.col("data").between(F.lit(start), F.lit(run_date)))
    return fact_rows(dated).select(*FACT_COLUMNS)


def fact_after_every_run(responses: DataFrame, months: int) -> DataFrame:
    """The fact after loading every stored run in date order, each replacing its own window.

    A line of run ``R`` dated ``d`` survives when no later run's window holds ``d``; that is,
    when ``R`` is the latest run whose window contains ``d``. The owner of each day comes from
    exploding every run's window (a calendar: runs x window days, independent of the data), so
    all runs are computed in one plan rather than replayed one by one.
    """
    if months < 0:
        raise ValueError("look-back months must be 0 or more")
    owners = _day_owners(responses, months)
    lines = staged_lines(counted_replies(responses))
    dated = lines.filter(F.col("data").isNotNull()
                         & F.col("data").between(F.add_months(F.col("run_date"), -months),
                                                 F.col("run_date")))
    kept = dated.join(owners, (dated["data"] == owners["day"])
                      & (dated["run_date"] == owners["owner"]), "inner")
    return fact_rows(kept.select(*dated.columns)).select(*FACT_COLUMNS)


def _day_owners(responses: DataFrame, months: int) -> DataFrame:
    """``day, owner``: the latest run whose window of the fact holds the day."""
    runs = responses.select("run_date").distinct()
    return (runs.select("run_date", F.explode(calendar_days(
                F.add_months(F.col("run_date"), -months), F.col("run_date"))).alias("day"))
            .groupBy("day").agg(F.max("run_date").alias("owner")))


def lost_lines(responses: DataFrame, months: int) -> DataFrame:
    """Fact rows of the condominium days that the latest run over them left empty because it got no
    reply, with ``restored_from``.

    They come from the latest earlier run with a successful reply for the day. An empty reply is an
    answer too: such a day is not lost, and no older reply is used in its place.
    """
    if months < 0:
        raise ValueError("look-back months must be 0 or more")
    owners = _day_owners(responses, months)
    answered = responses.filter(F.col("status_code") == 200).select("run_date", *REQUEST_KEYS)
    run, owner = F.col("run_date"), F.col("owner")
    sources = (answered.join(owners, answered["dia"] == owners["day"]).groupBy(*REQUEST_KEYS)
               .agg(F.bool_or(run == owner).alias("kept"), F.max(F.when(run < owner, run)).alias("run_date"))
               .filter("NOT kept AND run_date IS NOT NULL").drop("kept"))
    replies = counted_replies(responses).join(sources, ["run_date", *REQUEST_KEYS], "left_semi")
    rows = fact_rows(staged_lines(replies).filter(F.col("data").isNotNull()))
    return rows.select(*FACT_COLUMNS, F.col("run_date").alias("restored_from"))


def repair_fact(spark: SparkSession, responses: DataFrame, warehouse_root: str,
                months: int) -> DataFrame:
    """Add the lost lines to the warehouse's fact and return those added by this or an earlier repair.

    A lost day has no rows in the fact, so days that have some were repaired before and are left
    alone. All other rows stay as they are."""
    from tallyhouse.operators.loads import Table, append_table, materialize

    wh, lost = LedgerWarehouse(warehouse_root), lost_lines(responses, months)
    present = wh.fact.read(spark).select("id_condominio", "data").distinct()
    missing = materialize(lost.join(present, ["id_condominio", "data"], "left_anti").select(*lost.columns))
    repairs = Table(wh.path("facts/repaired_lines"), lost.schema)
    append_table(missing.withColumn(FACT_MONTH, F.trunc(F.col("data").cast("date"), "month")), wh.fact)
    append_table(missing, repairs)
    return repairs.read(spark)


def expense_benchmark(fact: DataFrame) -> DataFrame:
    """Each condominium's monthly expense per second-level account beside the median of all
    condominiums that have that account in that month.

    Deeper accounts count towards their second level; the codes' text is kept (``2.01`` is not
    ``2.1``)."""
    parts = F.split("id_conta", r"\.")
    second = F.get(parts, 1)
    lines = fact.filter((F.col("conta_nivel_1") == 2) & (second != ""))
    keys = [F.trunc(F.col("data").cast("date"), "month").alias("month"),
            F.concat_ws(".", parts[0], second).alias("account")]
    amounts = lines.groupBy("id_condominio", *keys).agg(
        F.coalesce(F.sum("valor"), F.lit(0)).cast("decimal(38,10)").alias("amount"))
    peers = amounts.groupBy("month", "account").agg(
        F.count("*").alias("peers"), F.median("amount").cast("double").alias("peer_median"))
    return amounts.join(peers, ["month", "account"]).select(
        "id_condominio", "month", "account", "amount", "peers", "peer_median")


def run_changes(responses: DataFrame) -> DataFrame:
    """Report lines that a run found more or less often than the run before, for the days both
    runs fetched. Lines are told apart by account, description and amount, as exact text."""
    # One row per run date: the window's single partition is as long as the calendar of runs.
    runs = responses.select("run_date").distinct().withColumn(
        "previous_run", F.lag("run_date").over(Window.orderBy("run_date")))
    fetched = (responses.filter(F.col("status_code") == 200)
               .select("run_date", "id_condominio", "dia").distinct())
    both = fetched.join(runs, "run_date").join(
        fetched.withColumnRenamed("run_date", "previous_run"),
        ["previous_run", "id_condominio", "dia"])
    text = ["conta", "descricao", "valor"]
    lines = (staged_lines(counted_replies(responses))
             .groupBy("run_date", F.col("src_condominio").alias("id_condominio"),
                      F.col("src_dia").alias("dia"), *text)
             .agg(F.count(F.lit(1)).alias("n")))
    keys = ["run_date", "previous_run", "id_condominio", "dia", *text]
    none = F.lit(0).cast("bigint")
    after = both.join(lines, ["run_date", "id_condominio", "dia"]).select(
        *keys, none.alias("lines_before"), F.col("n").alias("lines_after"))
    before = both.join(lines.withColumnRenamed("run_date", "previous_run"),
                       ["previous_run", "id_condominio", "dia"]).select(
        *keys, F.col("n").alias("lines_before"), none.alias("lines_after"))
    return (after.unionByName(before).groupBy(*keys)
            .agg(F.sum("lines_before").alias("lines_before"),
                 F.sum("lines_after").alias("lines_after"))
            .filter("lines_before != lines_after"))


def monthly_balance(fact: DataFrame) -> DataFrame:
    """Per condominium and month of the fact: revenue (accounts under ``1``), expense (accounts
    under ``2``), other lines, and revenue minus expense. Amounts are exact decimals; a month
    with no line of a kind gets 0. Partial sums combine map-side, so a condominium with far
    more lines than the others is still summed by many tasks."""
    level1 = F.col("conta_nivel_1")
    amount = F.col("valor")
    zero = F.lit(0).cast("decimal(38,10)")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, amount)), zero)
    sums = (fact.groupBy("id_condominio", F.trunc(F.col("data").cast("date"), "month").alias("mes"))
            .agg(total(level1 == 1).alias("receitas"), total(level1 == 2).alias("despesas"),
                 total(level1.isNull() | ~level1.isin(1, 2)).alias("outras"),
                 F.count(F.lit(1)).alias("linhas")))
    return sums.select("id_condominio", "mes", "receitas", "despesas", "outras",
                       (F.col("receitas") - F.col("despesas")).cast("decimal(38,10)").alias("saldo"),
                       F.col("linhas").cast("bigint"))


# ---------------------------------------------------------------- the job

class LedgerWarehouse:
    """Folders of the ledger job's staging copies, dimensions, reply store and fact."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def fact(self):
        from tallyhouse.operators.loads import Table
        schema = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField(FACT_MONTH, T.DateType())])
        return Table(self.path("facts/fato_receita_despesa"), schema, (FACT_MONTH,))


def run_ledger(spark: SparkSession, register_api: Callable[[DataFrame], DataFrame],
               report_api: Callable[[DataFrame], DataFrame], warehouse_root: str, run_date: dt.date,
               months: int, base_url: str = DEFAULT_BASE_URL,
               register_url: str = DEFAULT_REGISTER_URL, register_pages: int = 1, rounds: int = 4,
               fetch_slices: int = 8, pause: float = 0.0) -> DataFrame:
    """The weekly ledger job for run date ``R`` with ``N`` look-back months.

    Requests the register and, for every condominium and day of the fetch window, the daily report.
    Both APIs take requests with a ``request_url``, such as those made by
    :func:`tallyhouse.sources.rest.url_api`. Each attempt's reply is appended to a store in the
    warehouse before anything reads it, in ``fetch_slices`` parts a round, so a run that stops keeps
    what it has and its rerun asks only for the rest. Requests that still fail after ``rounds``
    attempts are kept in ``staging/failed_requests``. Returns the rows the fact window received,
    read back from the fact table.
    """
    from tallyhouse.operators.loads import (Table, reload_dimension, replace_date_range,
                                            replace_table)
    from tallyhouse.sources.rest import send_in_rounds

    run_date = as_date(run_date)
    wh = LedgerWarehouse(warehouse_root)
    register = stage_register(
        spark, fetch_register(spark, register_api, wh.path("staging/register_replies"), run_date,
                              register_url, register_pages, rounds, pause),
        wh.path("staging/st_condominio"))
    reload_dimension(dim_condominium(register), wh.path("dimensions/dim_condominio"))

    store = Table(wh.path("staging/ledger_replies"), spark.createDataFrame([], REPLY_SCHEMA).schema,
                  ("run_date",))
    run = F.lit(run_date).alias("run_date")
    send_in_rounds(request_grid(register, run_date, months, base_url),
                   lambda requests: report_api(requests).select("*", run), store, REQUEST_KEYS,
                   rounds, fetch_slices, pause, history=lambda: _run(store.read(spark), run_date))
    responses = store.read(spark)

    replace_table(failed_requests(responses, run_date), wh.path("staging/failed_requests"))
    replace_table(staged_lines(counted_replies(responses, run_date)),
                  wh.path("staging/st_relatorio_receita_despesa"))
    lines = spark.read.parquet(wh.path("staging/st_relatorio_receita_despesa"))
    reload_dimension(dim_expense_account(lines), wh.path("dimensions/dim_conta_despesa"))

    start = rolling_window_start(run_date, months)
    replace_date_range(fact_ledger(lines, run_date, months), wh.fact, "data", start, run_date,
                       FACT_MONTH)
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(run_date, dt.time())).cast("timestamp_ntz")
    return wh.fact.read(spark).filter(F.col("data").between(lo, hi)).select(*FACT_COLUMNS)
