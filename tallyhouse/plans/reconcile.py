"""Contract reconciliation: set each billed contract's service quantity to the month's billed
units through the billing API, and give every billing fact row one outcome.

:func:`store_lookups` makes the three lookups and stores their replies. Stages, each reading only
stored replies (latest row by ``fetched_at`` per tenant, call and
exact request key):

1. ``ListarContratos`` once per distinct tax id of the month's fact rows (:func:`contract_listing`);
2. ``ListarCadastroServico`` once per tenant for its configured service code
   (:func:`service_lookup`);
3. ``ConsultarContrato`` once per listed contract; the first listed contract whose detail carries
   the fact row's contract number is the match (:func:`contract_match`);
4. the matched contract is patched (:func:`patch_contract`) and written to an outbox, then sent
   with ``UpsertContrato`` (:func:`send_outbox`) until it is accepted, skipping payloads that
   already have a successful receipt; :func:`unsent_contracts` lists what was never accepted;
5. every fact row gets one outcome (:func:`classify_outcomes`), reported per tenant
   (:func:`outcome_reports`, :func:`run_summary`).

JSON replies are parsed into Spark variants, so fields the job never reads (and explicit nulls)
survive the patch unchanged. Every step is a join or an aggregation keyed by tenant and tax id
or contract code; nothing is looped over on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.latest import latest_per_key

LIST_CALL = "ListarContratos"
DETAIL_CALL = "ConsultarContrato"
SERVICE_CALL = "ListarCadastroServico"
UPSERT_CALL = "UpsertContrato"

CONTRACT_KEYS = ("tenant", "n_cod_ctr")
# What tells stored replies apart.
REPLY_KEYS = ("tenant", "call", "request_key")
REPLY_SCHEMA = "tenant string, call string, request_key string, status_code int, body string, " \
               "fetched_at timestamp_ntz"

# Each tenant's configured service code in the billing API.
DEFAULT_SERVICE_CODES = {"firm_a": "SRV-FOLHA-A", "firm_b": "SRV-FOLHA-B"}

# Stage names and detail texts of the failure report, as the billing team reads them.
STAGE_LIST = "Buscar o contrato do cliente"
STAGE_CONTRACT = "Buscar o contrato"
STAGE_ITEM = "Buscar o item no contrato"
STAGE_ERROR = "Erro"
DETAIL_CONTRACT_NOT_FOUND = "Não encontrado o contrato!"
DETAIL_ITEM_NOT_FOUND = "Não encontrado o item no contrato!"
DETAIL_UNREADABLE_PREFIX = "Não encontrado o contrato! \n "

OUTCOME_COLUMNS = ("tenant", "cliente", "cnpj_cpf", "contrato", "folhas", "status", "n_cod_ctr",
                   "detalhe")


def fact_for_reconciliation(fact: DataFrame) -> DataFrame:
    """Billing fact rows renamed for the reconciliation: tenant, cliente, cnpj_cpf, contrato,
    folhas."""
    return fact.select(F.col("empresa").alias("tenant"), "cliente",
                       F.col("cnpj").alias("cnpj_cpf"), "contrato",
                       F.col("folhas_apuradas").cast("bigint").alias("folhas"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """The latest stored reply of every (tenant, call, request key), with the store's columns.

    Taking the latest again is a no-op, so the stages accept either the raw store or this
    reduced copy; jobs write the reduced copy once and let every stage read it.
    """
    return latest_per_key(replies, ["tenant", "call", "request_key"], "fetched_at",
                          ["status_code", "body"])


def stored_replies(replies: DataFrame, call: str) -> DataFrame:
    """Latest stored reply per (tenant, request_key) of one call, with its parsed body."""
    latest = latest_per_key(replies.filter(F.col("call") == call), ["tenant", "request_key"],
                            "fetched_at", ["status_code", "body"])
    return latest.withColumn("doc", F.try_parse_json("body"))


def _ok(status: Column) -> Column:
    return F.coalesce(status == 200, F.lit(False))


def contract_listing(fact: DataFrame, replies: DataFrame) -> DataFrame:
    """Listed contracts per billed tax id, in listing order: (tenant, cnpj_cpf, pos, n_cod_ctr,
    c_num_ctr). Tax ids without a readable status-200 listing give no rows."""
    tax_ids = fact.select("tenant", "cnpj_cpf").distinct()
    listing = stored_replies(replies, LIST_CALL).withColumnRenamed("request_key", "cnpj_cpf")
    ok = (tax_ids.join(listing, ["tenant", "cnpj_cpf"], "inner")
          .filter(_ok(F.col("status_code")) & F.col("doc").isNotNull()))
    items = ok.select("tenant", "cnpj_cpf", F.posexplode(
        F.try_variant_get("doc", "$.contratoCadastro", "array<variant>")).alias("pos", "c"))
    return items.select(
        "tenant", "cnpj_cpf", F.col("pos").cast("int"),
        F.try_variant_get("c", "$.cabecalho.nCodCtr", "bigint").alias("n_cod_ctr"),
        F.try_variant_get("c", "$.cabecalho.cNumCtr", "string").alias("c_num_ctr"))


def service_lookup(spark: SparkSession, replies: DataFrame,
                   service_codes: Mapping[str, str] = DEFAULT_SERVICE_CODES) -> DataFrame:
    """(tenant, service_code, n_cod_serv): the first listed service id of each tenant's code."""
    tenants = spark.createDataFrame(sorted(service_codes.items()), "tenant string, service_code string")
    services = stored_replies(replies, SERVICE_CALL).withColumnRenamed("request_key", "service_code")
    joined = tenants.join(services, ["tenant", "service_code"], "left")
    serv = F.when(_ok(F.col("status_code")),
                  F.try_variant_get("doc", "$.cadastros[0].intListar.nCodServ", "bigint"))
    return joined.select("tenant", "service_code", serv.alias("n_cod_serv"))


def _listed_details(listing: DataFrame, replies: DataFrame) -> DataFrame:
    details = stored_replies(replies, DETAIL_CALL).select(
        "tenant", F.col("request_key").alias("detail_key"),
        F.col("status_code").alias("detail_status"), F.col("body").alias("detail_body"),
        F.col("doc").alias("detail_doc"))
    keyed = listing.withColumn("detail_key", F.col("n_cod_ctr").cast("string"))
    return keyed.join(details, ["tenant", "detail_key"], "left")


def _matches(details: DataFrame) -> DataFrame:
    """First readable listed contract per (tenant, tax id, detail contract number)."""
    number = F.try_variant_get("detail_doc", "$.contratoCadastro.cabecalho.cNumCtr", "string")
    readable = details.filter(_ok(F.col("detail_status")) & F.col("detail_doc").isNotNull())
    first = F.min(F.struct("pos", "n_cod_ctr", "detail_body"))
    return (readable.withColumn("matched_number", number)
            .filter(F.col("matched_number").isNotNull())
            .groupBy("tenant", "cnpj_cpf", "matched_number").agg(first.alias("m"))
            .select("tenant", "cnpj_cpf", F.col("matched_number").alias("contrato"),
                    F.col("m.pos").alias("pos"), F.col("m.n_cod_ctr").alias("n_cod_ctr"),
                    F.col("m.detail_body").alias("matched_body")))


def contract_match(fact: DataFrame, replies: DataFrame) -> DataFrame:
    """Per fact row, the first listed contract whose detail carries its exact contract number."""
    listing = contract_listing(fact, replies)
    matches = _matches(_listed_details(listing, replies))
    return (fact.join(matches, ["tenant", "cnpj_cpf", "contrato"], "left")
            .select("tenant", "cliente", "cnpj_cpf", "contrato", "n_cod_ctr", "pos"))


def _items(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.contratoCadastro.itensContrato", "array<map<string,variant>>")


def _service_of(item: Column) -> Column:
    return F.try_variant_get(item["itemCabecalho"], "$.codServico", "bigint")


def _reconcile_base(spark: SparkSession, fact: DataFrame, replies: DataFrame,
                    service_codes: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    # A reply without a time is a request that the API had no reply to.
    listing_replies = stored_replies(replies, LIST_CALL).filter("fetched_at IS NOT NULL").select(
        F.lit(True).alias("listed"), "tenant", F.col("request_key").alias("cnpj_cpf"), F.col("status_code").alias("list_status"),
        F.col("body").alias("list_body"), F.col("doc").alias("list_doc"))
    listing = contract_listing(fact, replies)
    details = _listed_details(listing, replies)
    bad_detail = (details.filter(_ok(F.col("detail_status")) & F.col("detail_doc").isNull())
                  .select("tenant", "cnpj_cpf").distinct().withColumn("bad_detail", F.lit(True)))
    services = service_lookup(spark, replies, service_codes).select("tenant", "n_cod_serv")
    base = (fact.join(listing_replies, ["tenant", "cnpj_cpf"], "left")
            .join(bad_detail, ["tenant", "cnpj_cpf"], "left")
            .join(_matches(details), ["tenant", "cnpj_cpf", "contrato"], "left")
            .join(services, "tenant", "left"))
    serv = F.col("n_cod_serv")
    has_item = F.exists(_items(F.try_parse_json("matched_body")),
                        lambda item: F.coalesce(_service_of(item) == serv, F.lit(False)))
    status = (F.when(F.col("listed").isNull() | serv.isNull(), F.lit("error"))
              .when(~_ok(F.col("list_status")), F.lit("list_failed"))
              .when(F.col("list_doc").isNull() | F.coalesce(F.col("bad_detail"), F.lit(False)),
                    F.lit("error"))
              .when(F.col("n_cod_ctr").isNotNull() & has_item, F.lit("updated"))
              .when(F.col("n_cod_ctr").isNotNull(), F.lit("item_not_found"))
              .otherwise(F.lit("contract_not_found")))
    return base.withColumn("status", status), details


def classify_outcomes(spark: SparkSession, fact: DataFrame, replies: DataFrame,
                      service_codes: Mapping[str, str] = DEFAULT_SERVICE_CODES) -> DataFrame:
    """One outcome per fact row, plus a ``detail_failed`` row per listed contract whose detail
    is missing or not status 200 (for rows that were not ``list_failed`` or ``error``)."""
    return _outcomes(*_reconcile_base(spark, fact, replies, service_codes))


def _outcomes(base: DataFrame, details: DataFrame) -> DataFrame:
    main = base.select(
        "tenant", "cliente", "cnpj_cpf", "contrato", "folhas", "status",
        F.col("n_cod_ctr").cast("bigint").alias("n_cod_ctr"),
        F.when(F.col("status") == "list_failed", F.col("list_body")).alias("detalhe"))
    unreadable = details.filter(~_ok(F.col("detail_status"))).select(
        "tenant", "cnpj_cpf", F.col("c_num_ctr").alias("failed_contract"),
        F.col("n_cod_ctr").alias("failed_code"), F.col("detail_body"))
    eligible = base.filter(~F.col("status").isin("list_failed", "error")).select(
        "tenant", "cliente", "cnpj_cpf")
    failed = eligible.join(unreadable, ["tenant", "cnpj_cpf"], "inner").select(
        "tenant", "cliente", "cnpj_cpf", F.col("failed_contract").alias("contrato"),
        F.lit(None).cast("bigint").alias("folhas"), F.lit("detail_failed").alias("status"),
        F.col("failed_code").cast("bigint").alias("n_cod_ctr"),
        F.col("detail_body").alias("detalhe"))
    return main.unionByName(failed).select(*OUTCOME_COLUMNS)


def _patched_items(items: Column, service: Column, units: Column) -> Column:
    def patch(item):
        kept = F.map_filter(item, lambda k, _: k != "itemOutrasInf")
        head = F.try_variant_get(item["itemCabecalho"], "$", "map<string,variant>")
        new_head = F.map_concat(F.map_filter(head, lambda k, _: k != "quant"),
                                F.create_map(F.lit("quant"), units.cast("variant")))
        replaced = F.map_concat(F.map_filter(kept, lambda k, _: k != "itemCabecalho"),
                                F.create_map(F.lit("itemCabecalho"), F.to_variant_object(new_head)))
        return F.when(F.coalesce(_service_of(item) == service, F.lit(False)), replaced) \
            .otherwise(kept)
    return F.transform(items, patch)


def patch_contract(spark: SparkSession, fact: DataFrame, replies: DataFrame,
                   service_codes: Mapping[str, str] = DEFAULT_SERVICE_CODES) -> DataFrame:
    """The contract document to send for each ``updated`` fact row: exactly ``cabecalho``,
    ``itensContrato`` and ``infAdic`` of the matched detail; every item loses
    ``itemOutrasInf``; items of the tenant's service get ``quant`` = billed units."""
    return _patched(_reconcile_base(spark, fact, replies, service_codes)[0])


def _patched(base: DataFrame) -> DataFrame:
    doc = F.try_parse_json("matched_body")
    cab = F.try_variant_get(doc, "$.contratoCadastro.cabecalho", "variant")
    inf = F.try_variant_get(doc, "$.contratoCadastro.infAdic", "variant")
    items = _patched_items(_items(doc), F.col("n_cod_serv"), F.col("folhas"))

    def js(c: Column) -> Column:
        return F.coalesce(F.to_json(c), F.lit("null"))
    payload = F.concat(F.lit('{"cabecalho":'), js(cab), F.lit(',"itensContrato":'), js(items),
                       F.lit(',"infAdic":'), js(inf), F.lit("}"))
    return (base.filter(F.col("status") == "updated")
            .select("tenant", "cliente", "cnpj_cpf", "contrato",
                    F.col("n_cod_ctr").cast("bigint").alias("n_cod_ctr"),
                    payload.alias("payload")))


def outcome_reports(outcomes: DataFrame) -> DataFrame:
    """The updated and failed reports of each tenant with stage names and detail texts."""
    status = F.col("status")
    updated = status == "updated"
    etapa = (F.when(updated, F.lit(None).cast("string"))
             .when(status == "list_failed", F.lit(STAGE_LIST))
             .when(status == "detail_failed", F.lit(STAGE_CONTRACT))
             .when(status == "contract_not_found", F.lit(STAGE_CONTRACT))
             .when(status == "item_not_found", F.lit(STAGE_ITEM))
             .otherwise(F.lit(STAGE_ERROR)))
    detalhe = (F.when(updated, F.lit(None).cast("string"))
               .when(status == "list_failed", F.col("detalhe"))
               .when(status == "detail_failed",
                     F.concat(F.lit(DETAIL_UNREADABLE_PREFIX), F.col("detalhe")))
               .when(status == "contract_not_found", F.lit(DETAIL_CONTRACT_NOT_FOUND))
               .when(status == "item_not_found", F.lit(DETAIL_ITEM_NOT_FOUND)))
    return outcomes.select(
        "tenant", F.when(updated, F.lit("updated")).otherwise(F.lit("failed")).alias("report"),
        "cnpj_cpf", "contrato",
        F.when(updated, F.col("folhas")).cast("bigint").alias("folhas"),
        detalhe.alias("detalhe"), etapa.alias("etapa"))


REPORT_COLUMNS = ("tenant", "report", "cnpj_cpf", "contrato", "folhas", "detalhe", "etapa")


def write_reports(reports: DataFrame, path: str, tenants: Sequence[str],
                  file_format: str = "parquet") -> None:
    """Replace both reports of the listed tenants, each in a folder of its own
    (``<path>/tenant=<t>/report=<updated|failed>``), even when a report has no rows. As ``csv``, the
    files have a header line and open in any spreadsheet."""
    from tallyhouse.operators.loads import Table, replace_slices

    replace_slices(reports, Table(path, reports.schema, ("tenant", "report"), file_format=file_format),
                   [{"tenant": t, "report": r} for t in tenants for r in ("updated", "failed")])


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports of all tenants, from Parquet files."""
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def run_summary(fact: DataFrame, reports: DataFrame, tenants) -> DataFrame:
    """Per tenant: fact rows, updated report rows and failed report rows.

    A listed tenant with no fact rows fails the run instead of giving a row.
    """
    counts = fact.groupBy("tenant").agg(F.count(F.lit(1)).alias("fact_rows"))
    present = {r["tenant"] for r in counts.select("tenant").collect()}
    missing = sorted(set(tenants) - present)
    if missing:
        raise ValueError(f"no billing fact rows for tenants {missing}")
    per_report = reports.groupBy("tenant").agg(
        F.count_if(F.col("report") == "updated").alias("updated"),
        F.count_if(F.col("report") == "failed").alias("failed"))
    return (counts.join(per_report, "tenant", "left")
            .select("tenant", F.col("fact_rows").cast("bigint"),
                    F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed")))


def require_fact_rows(fact: DataFrame, tenants) -> None:
    """Fail when a tenant has no fact rows for the month (an empty month is an error)."""
    present = {r["tenant"] for r in fact.select("tenant").distinct().collect()}
    missing = sorted(set(tenants) - present)
    if missing:
        raise ValueError(f"no billing fact rows for tenants {missing}; nothing to reconcile")


def value_preview(spark: SparkSession, fact: DataFrame, replies: DataFrame,
                  service_codes: Mapping[str, str] = DEFAULT_SERVICE_CODES) -> DataFrame:
    """How the reconciliation would change the quantity and value of every billed contract item.

    Only reads stored replies. If several fact rows match one contract, the one that would be
    sent last counts.
    """
    base, _ = _reconcile_base(spark, fact, replies, service_codes)
    final = base.filter(F.col("status") == "updated").groupBy("tenant", "n_cod_ctr").agg(
        F.max(F.struct("cliente", "cnpj_cpf", "contrato", "folhas", "n_cod_serv",
                       "matched_body")).alias("last"))
    items = final.select("tenant", "n_cod_ctr", "last.folhas", "last.n_cod_serv", F.posexplode(
        _items(F.try_parse_json("last.matched_body"))).alias("item_pos", "item"))

    def number(field: str) -> Column:
        return F.try_variant_get(F.col("item")["itemCabecalho"], f"$.{field}", "double")
    return (items.filter(_service_of(F.col("item")) == F.col("n_cod_serv"))
            .select("tenant", "n_cod_ctr", "item_pos", number("quant").alias("old_quantity"),
                    F.col("folhas").alias("new_quantity"),
                    number("valorUnit").alias("unit_value"))
            .withColumn("value_change", (F.col("new_quantity") - F.col("old_quantity"))
                        * F.col("unit_value")))


def stale_contracts(spark: SparkSession, fact: DataFrame, replies: DataFrame,
                    service_codes: Mapping[str, str] = DEFAULT_SERVICE_CODES) -> DataFrame:
    """Contracts that go on charging the payroll service although no fact row updates them.

    Looks at every contract with a readable reply. ``quantity`` and ``monthly_value`` add up its
    payroll items; ``tax_ids`` are those under which the API lists it. Only reads stored replies.
    """
    base, _ = _reconcile_base(spark, fact, replies, service_codes)
    updated = base.filter(F.col("status") == "updated").select(*CONTRACT_KEYS)
    services = service_lookup(spark, replies, service_codes).select("tenant", "n_cod_serv")
    readable = _ok(F.col("status_code")) & F.col("doc").isNotNull()
    contracts = stored_replies(replies, DETAIL_CALL).filter(readable).join(services, "tenant").select(
        "tenant", F.col("request_key").try_cast("bigint").alias("n_cod_ctr"),
        F.try_variant_get("doc", "$.contratoCadastro.cabecalho.cNumCtr", "string").alias("c_num_ctr"),
        F.filter(_items(F.col("doc")), lambda item: _service_of(item) == F.col("n_cod_serv"))
        .alias("items"))

    def number(item: Column, field: str) -> Column:
        return F.coalesce(F.try_variant_get(item["itemCabecalho"], f"$.{field}", "double"), F.lit(0.0))

    def total(value: Callable[[Column], Column]) -> Column:
        return F.aggregate("items", F.lit(0.0), lambda sum_, item: sum_ + value(item))

    listed = stored_replies(replies, LIST_CALL).filter(readable).select(
        "tenant", "request_key", F.explode(F.try_variant_get(
            "doc", "$.contratoCadastro", "array<variant>")).alias("entry"))
    tax_ids = listed.groupBy("tenant", F.try_variant_get(
        "entry", "$.cabecalho.nCodCtr", "bigint").alias("n_cod_ctr")).agg(
        F.sort_array(F.collect_set("request_key")).alias("tax_ids"))
    return (contracts.join(updated, list(CONTRACT_KEYS), "left_anti")
            .join(tax_ids, list(CONTRACT_KEYS), "left").select(
                *CONTRACT_KEYS, "c_num_ctr", total(lambda i: number(i, "quant")).alias("quantity"),
                total(lambda i: number(i, "quant") * number(i, "valorUnit")).alias("monthly_value"),
                F.coalesce("tax_ids", F.array().cast("array<string>")).alias("tax_ids"))
            .filter("quantity > 0"))


# ---------------------------------------------------------------- lookups, sending and the job

def recorded_contract_api(replies: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """The contract API played from stored replies, each request getting its latest one."""
    from tallyhouse.sources.rest import recorded_api

    return recorded_api(latest_replies(replies), REPLY_KEYS)


def store_lookups(spark: SparkSession, fact: DataFrame, store_path: str,
                  api: Callable[[DataFrame], DataFrame],
                  service_codes: Mapping[str, str] = DEFAULT_SERVICE_CODES,
                  slices: int = 1) -> DataFrame:
    """Make every lookup that the fact rows need and store the replies.

    Each tenant's service, each tax id's contracts and each listed contract are asked for once; a
    request that already has a stored reply is not sent again. All replies of a stage are stored
    before the next reads them, in ``slices`` parts, so a stopped run goes on where it stopped.
    Returns the latest reply of every request.
    """
    from tallyhouse.operators.loads import Table, append_table
    from tallyhouse.sources import rest

    store = Table(store_path, spark.createDataFrame([], REPLY_SCHEMA).schema)

    def ask(call: str, rows: DataFrame, key: str, parameter: Column) -> None:
        body = F.to_json(F.struct(F.lit(call).alias("call"), F.array(parameter).alias("param")))
        requests = rows.filter(F.col(key).isNotNull()).select(
            "tenant", F.lit(call).alias("call"), F.col(key).cast("string").alias("request_key"),
            body.alias("request_body")).distinct()
        answered = store.read(spark).filter(F.col("status_code").isNotNull()).select(*REPLY_KEYS)
        todo = requests.join(answered, list(REPLY_KEYS), "left_anti")
        for part in rest.request_slices(todo, REPLY_KEYS, slices):
            append_table(api(part), store)

    tenants = spark.createDataFrame(sorted(service_codes.items()), "tenant string, code string")
    ask(SERVICE_CALL, tenants.join(fact, "tenant", "left_semi"), "code",
        F.struct(F.col("code").alias("cCodigo")))
    ask(LIST_CALL, fact, "cnpj_cpf", F.struct(F.col("cnpj_cpf").alias("filtrar_cnpj_cpf")))
    ask(DETAIL_CALL, contract_listing(fact, store.read(spark)), "n_cod_ctr",
        F.struct(F.struct(F.col("n_cod_ctr").alias("nCodCtr")).alias("contratoChave")))
    return latest_replies(store.read(spark))


def outbox_rows(patched: DataFrame) -> DataFrame:
    """Outbox rows: one upsert request per patched contract, keyed by the payload's hash."""
    request = F.concat(F.lit('{"call":"' + UPSERT_CALL + '","param":['), F.col("payload"),
                       F.lit("]}"))
    return patched.select("tenant", "cliente", "cnpj_cpf", "contrato", "n_cod_ctr", "payload",
                          F.sha2("payload", 256).alias("payload_hash"),
                          request.alias("request_body"))


RECEIPT_SCHEMA = "tenant string, n_cod_ctr bigint, payload_hash string, attempt int, " \
                 "fetched_at timestamp_ntz, status_code int, body string"


def upsert_api(transport, url: str, partitions: int = 1) -> Callable[[DataFrame], DataFrame]:
    """The billing API's upsert call at ``url``."""
    from tallyhouse.sources.rest import fetch

    def send(requests: DataFrame) -> DataFrame:
        return fetch(requests.withColumn("request_url", F.lit(url)), transport,
                     [*CONTRACT_KEYS, "payload_hash", "attempt"], method="POST",
                     payload_column="request_body", partitions=partitions)
    return send


def recorded_upsert_api(replies: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """The upsert call played from stored replies (``tenant, request_key, attempt, status_code,
    body``): the first time a contract is sent it gets its first reply, and so on."""
    from tallyhouse.sources.rest import recorded_api

    code = F.col("request_key").cast("bigint").alias("n_cod_ctr")
    return recorded_api(replies.select("tenant", code, "attempt", "status_code", "body").distinct(),
                        [*CONTRACT_KEYS, "attempt"], carry=["payload_hash"])


def final_payloads(outbox: DataFrame) -> DataFrame:
    """One row per contract: if several rows address it, the last by client, tax id and contract
    number counts."""
    last = F.max(F.struct("cliente", "cnpj_cpf", "contrato", "payload_hash", "request_body"))
    return outbox.groupBy(*CONTRACT_KEYS).agg(last.alias("last")).select(
        *CONTRACT_KEYS, "last.payload_hash", "last.request_body")


def _since_last_change(receipts: DataFrame, final: DataFrame) -> DataFrame:
    """Receipts for the contracts' final payloads, none older than the latest success of another
    payload: what was accepted before that is no longer in force."""
    wanted = final.select(*CONTRACT_KEYS, F.col("payload_hash").alias("wanted"))
    other = _ok(F.col("status_code")) & (F.col("payload_hash") != F.col("wanted"))
    contract = Window.partitionBy(*CONTRACT_KEYS)
    return (receipts.join(wanted, list(CONTRACT_KEYS))
            .withColumn("changed_at", F.max(F.when(other, F.col("fetched_at"))).over(contract))
            .filter((F.col("payload_hash") == F.col("wanted"))
                    & (F.col("changed_at").isNull() | (F.col("fetched_at") > F.col("changed_at"))))
            .drop("wanted", "changed_at"))


def send_outbox(spark: SparkSession, outbox: DataFrame, receipts_path: str,
                api: Callable[[DataFrame], DataFrame], rounds: int = 4,
                pause: float = 0.0) -> DataFrame:
    """Bring every contract of the outbox to its final payload; store one receipt per attempt.

    A contract is sent again, up to ``rounds`` times, while it fails in a way that may pass (see
    :func:`tallyhouse.sources.rest.send_in_rounds`). It is skipped if its final payload is the last
    one accepted, so a rerun sends only what is missing, and a quantity that returns to an
    earlier value is sent again. Sending is at least once, which is safe because the upsert sets an
    absolute quantity. Returns every receipt stored."""
    from tallyhouse.operators.loads import Table, materialize
    from tallyhouse.sources.rest import send_in_rounds

    receipts = Table(receipts_path, spark.createDataFrame([], RECEIPT_SCHEMA).schema)
    final = materialize(final_payloads(outbox))
    send_in_rounds(final, api, receipts, [*CONTRACT_KEYS, "payload_hash"], rounds, pause=pause,
                   history=lambda: _since_last_change(receipts.read(spark), final))
    return receipts.read(spark)


def unsent_contracts(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Contracts whose final payload was never accepted, with the number of attempts and the last
    reply: ``tenant, n_cod_ctr, attempts, status_code, body``."""
    final = final_payloads(outbox)
    last = F.max(F.struct("fetched_at", "status_code", "body")).alias("last")
    tried = _since_last_change(receipts, final).groupBy(*CONTRACT_KEYS).agg(
        F.count("*").alias("attempts"), F.bool_or(_ok(F.col("status_code"))).alias("sent"), last)
    return (final.join(tried, list(CONTRACT_KEYS), "left")
            .filter(~F.coalesce("sent", F.lit(False)))
            .select(*CONTRACT_KEYS, F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    "last.status_code", "last.body"))


def reconcile_and_report(spark: SparkSession, fact: DataFrame,
                         api: Callable[[DataFrame], DataFrame], out_root: str, month: dt.date,
                         service_codes: Mapping[str, str] = DEFAULT_SERVICE_CODES,
                         upserts: Callable[[DataFrame], DataFrame] | None = None,
                         report_format: str = "parquet") -> DataFrame:
    """Reconcile the month's fact rows of every configured tenant.

    Looks the contracts up through ``api``, then writes the outcomes, the outbox of patched
    contracts and each tenant's two reports below ``<out_root>/<year>-<month>``. Other tenants and
    months stay as they are. The outbox is sent through ``upserts``, and contracts that were never
    accepted are listed in ``unsent``; without ``upserts`` the outbox waits for a later run.
    Receipts are kept for all months together. ``report_format="csv"`` writes the reports for
    spreadsheets. Fails when a tenant has no fact rows. Returns these tenants' outcomes read back.
    """
    from tallyhouse.operators.loads import Table, materialize, replace_slices

    facts = fact_for_reconciliation(fact) if "empresa" in fact.columns else fact
    facts = materialize(facts.filter(F.col("tenant").isin(list(service_codes))))
    require_fact_rows(facts, service_codes)
    folder = f"{out_root}/{month:%Y-%m}"
    replies = materialize(store_lookups(spark, facts, f"{folder}/replies", api, service_codes))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        table = Table(f"{folder}/{name}", rows.schema, ("tenant",))
        replace_slices(rows, table, [{"tenant": t} for t in service_codes])
        return table.read(spark).filter(F.col("tenant").isin(list(service_codes)))

    base, details = _reconcile_base(spark, facts, replies, service_codes)
    base = materialize(base.drop("list_doc"))
    outcomes = stored(_outcomes(base, details), "outcomes")
    outbox = stored(outbox_rows(_patched(base)), "outbox")
    if upserts:
        receipts = send_outbox(spark, outbox, f"{out_root}/receipts", upserts)
        stored(unsent_contracts(outbox, receipts), "unsent")
    write_reports(outcome_reports(outcomes), f"{folder}/reports", list(service_codes), report_format)
    return outcomes
