"""Contract reconciliation on hand-built stored replies: every outcome status, the first-listed
match, the patched document and the per-tenant summary.

The tax ids, contract numbers and API replies below are made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import reconcile

T0 = dt.datetime(2024, 3, 18, 9, 0)
SERVICE = 777


def _listing(*contracts):
    return json.dumps({"contratoCadastro": [{"cabecalho": {"nCodCtr": code, "cNumCtr": number},
                                             "outro": 1} for code, number in contracts]})


def _detail(number, services, extra=None):
    items = [{"itemCabecalho": {"codServico": s, "quant": 1, "valor": 10.5, "nota": None},
              "itemOutrasInf": {"obs": "remove"}, "seq": i} for i, s in enumerate(services)]
    doc = {"cabecalho": {"cNumCtr": number, "nCodCtr": 0},
           "itensContrato": items, "infAdic": {"cCidade": "São Paulo"}, "emailCliente": "x"}
    return json.dumps({"contratoCadastro": doc, **(extra or {})})


FACT = [
    ("firm_a", "A", "tax-a", "C1", 5),          # updated
    ("firm_a", "B", "tax-b", "C2", 6),          # two listed contracts carry C2: first wins
    ("firm_a", "C", "tax-c", "C3", 7),          # listing status 500
    ("firm_a", "D", "tax-d", "C4", 8),          # one listed detail fails: extra row
    ("firm_a", "E", "tax-e", "C5", 9),          # no contract carries the number
    ("firm_a", "F", "tax-f", "C6", 2),          # matched, no item of the service
    ("firm_a", "G", "tax-g", "C7", 3),          # listing body does not parse
    ("firm_a", "H", "tax-h", "C8", 4),          # no listing stored at all
    ("firm_a", "I", "tax-a", "C9", 4),          # same tax id as A, number not listed
    ("firm_a", "J", "tax-j", "C10", 4),         # the listing ended in a transport error
]

REPLIES = [
    ("firm_a", reconcile.SERVICE_CALL, "SRV-FOLHA-A", 200,
     json.dumps({"cadastros": [{"intListar": {"nCodServ": SERVICE}},
                               {"intListar": {"nCodServ": 1}}]}), T0),
    ("firm_a", reconcile.LIST_CALL, "tax-a", 500, "old failure", T0 - dt.timedelta(hours=1)),
    ("firm_a", reconcile.LIST_CALL, "tax-a", 200, _listing((10, "C1")), T0),
    ("firm_a", reconcile.DETAIL_CALL, "10", 200, _detail("C1", [SERVICE, 5]), T0),
    ("firm_a", reconcile.LIST_CALL, "tax-b", 200, _listing((20, "C2"), (21, "C2")), T0),
    ("firm_a", reconcile.DETAIL_CALL, "20", 200, _detail("C2", [SERVICE]), T0),
    ("firm_a", reconcile.DETAIL_CALL, "21", 200, _detail("C2", [SERVICE]), T0),
    ("firm_a", reconcile.LIST_CALL, "tax-c", 500, "erro interno", T0),
    ("firm_a", reconcile.LIST_CALL, "tax-d", 200, _listing((40, "C4"), (41, "X")), T0),
    ("firm_a", reconcile.DETAIL_CALL, "40", 200, _detail("C4", [SERVICE]), T0),
    ("firm_a", reconcile.DETAIL_CALL, "41", 500, "detalhe indisponivel", T0),
    ("firm_a", reconcile.LIST_CALL, "tax-e", 200, _listing((50, "C5")), T0),
    ("firm_a", reconcile.DETAIL_CALL, "50", 200, _detail("OUTRO", [SERVICE]), T0),
    ("firm_a", reconcile.LIST_CALL, "tax-f", 200, _listing((60, "C6")), T0),
    ("firm_a", reconcile.DETAIL_CALL, "60", 200, _detail("C6", [5, 6]), T0),
    ("firm_a", reconcile.LIST_CALL, "tax-g", 200, '{"contratoCadastro": [', T0),
    ("firm_a", reconcile.LIST_CALL, "tax-j", None, None, T0),
]

REPLY_SCHEMA = ("tenant string, call string, request_key string, status_code int, body string, "
                "fetched_at timestamp_ntz")
FACT_SCHEMA = "tenant string, cliente string, cnpj_cpf string, contrato string, folhas bigint"
MONTH = dt.date(2024, 2, 1)
CODES = {"firm_a": "SRV-FOLHA-A"}


@pytest.fixture(scope="module")
def inputs(spark):
    return (spark.createDataFrame(FACT, FACT_SCHEMA),
            spark.createDataFrame(REPLIES, REPLY_SCHEMA))


def test_every_status(spark, inputs):
    fact, replies = inputs
    out = reconcile.classify_outcomes(spark, fact, replies, CODES).collect()
    main = {r["cliente"]: (r["status"], r["n_cod_ctr"]) for r in out if r["status"] != "detail_failed"}
    assert main == {"A": ("updated", 10), "B": ("updated", 20), "C": ("list_failed", None),
                    "D": ("updated", 40), "E": ("contract_not_found", None),
                    "F": ("item_not_found", 60), "G": ("error", None), "H": ("error", None),
                    "I": ("contract_not_found", None), "J": ("list_failed", None)}
    failed = [(r["cliente"], r["contrato"], r["n_cod_ctr"], r["folhas"], r["detalhe"])
              for r in out if r["status"] == "detail_failed"]
    assert failed == [("D", "X", 41, None, "detalhe indisponivel")]
    detail_c = [r["detalhe"] for r in out if r["cliente"] == "C"]
    assert detail_c == ["erro interno"]


def test_listing_in_order_once_per_tax_id(spark, inputs):
    fact, replies = inputs
    got = sorted((r["cnpj_cpf"], r["pos"], r["n_cod_ctr"], r["c_num_ctr"])
                 for r in reconcile.contract_listing(fact, replies).collect())
    assert [g for g in got if g[0] in ("tax-a", "tax-b")] == [
        ("tax-a", 0, 10, "C1"), ("tax-b", 0, 20, "C2"), ("tax-b", 1, 21, "C2")]


def test_service_lookup_takes_the_first_entry(spark, inputs):
    _, replies = inputs
    codes = {"firm_a": "SRV-FOLHA-A", "firm_b": "SRV-FOLHA-B"}
    got = {r["tenant"]: r["n_cod_serv"] for r in
           reconcile.service_lookup(spark, replies, codes).collect()}
    assert got == {"firm_a": SERVICE, "firm_b": None}


def test_patch_sets_quantity_drops_extra_info_and_keeps_unknown_fields(spark, inputs):
    fact, replies = inputs
    patched = {r["cliente"]: json.loads(r["payload"]) for r in
               reconcile.patch_contract(spark, fact, replies, CODES).collect()}
    assert sorted(patched) == ["A", "B", "D"]
    doc = patched["A"]
    assert sorted(doc) == ["cabecalho", "infAdic", "itensContrato"]
    assert doc["infAdic"] == {"cCidade": "São Paulo"}
    first, second = doc["itensContrato"]
    assert first == {"itemCabecalho": {"codServico": SERVICE, "quant": 5, "valor": 10.5,
                                       "nota": None}, "seq": 0}
    assert second == {"itemCabecalho": {"codServico": 5, "quant": 1, "valor": 10.5, "nota": None},
                      "seq": 1}


def test_reports_and_summary(spark, inputs):
    fact, replies = inputs
    outcomes = reconcile.classify_outcomes(spark, fact, replies, CODES)
    reports = reconcile.outcome_reports(outcomes).collect()
    by_client = {}
    for r in reports:
        by_client.setdefault(r["contrato"], []).append((r["report"], r["etapa"], r["detalhe"]))
    assert by_client["C1"] == [("updated", None, None)]
    assert by_client["C3"] == [("failed", reconcile.STAGE_LIST, "erro interno")]
    assert by_client["X"] == [("failed", reconcile.STAGE_CONTRACT,
                               "Não encontrado o contrato! \n detalhe indisponivel")]
    assert by_client["C5"] == [("failed", reconcile.STAGE_CONTRACT, "Não encontrado o contrato!")]
    assert by_client["C6"] == [("failed", reconcile.STAGE_ITEM,
                                "Não encontrado o item no contrato!")]
    assert by_client["C7"] == [("failed", reconcile.STAGE_ERROR, None)]
    summary = reconcile.run_summary(fact, reconcile.outcome_reports(outcomes), ["firm_a"]).collect()
    assert [(r["tenant"], r["fact_rows"], r["updated"], r["failed"]) for r in summary] == [
        ("firm_a", 10, 3, 8)]


def test_a_tenant_without_fact_rows_fails(spark, inputs):
    fact, replies = inputs
    with pytest.raises(ValueError):
        reconcile.require_fact_rows(fact, ["firm_a", "firm_b"])


def test_reconciliation_fails_for_a_tenant_without_fact_rows(spark, inputs, tmp_path):
    fact, replies = inputs
    codes = {"firm_a": "SRV-FOLHA-A", "firm_b": "SRV-FOLHA-B"}
    with pytest.raises(ValueError, match="no billing fact rows"):
        reconcile.reconcile_and_report(spark, fact, reconcile.recorded_contract_api(replies),
                                       str(tmp_path / "run"), MONTH, codes)
    assert not (tmp_path / "run").exists()


def test_lookups_are_made_once_and_reports_of_other_tenants_and_months_stay(spark, inputs, tmp_path):
    fact, replies = inputs
    sent = []
    recorded = reconcile.recorded_contract_api(replies)

    def api(requests):
        sent.append(requests.count())
        return recorded(requests)

    root = str(tmp_path / "run")
    got = reconcile.reconcile_and_report(spark, fact, api, root, MONTH, CODES)
    want = reconcile.classify_outcomes(spark, fact, replies, CODES)
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
    assert sent == [1, 9, 7]
    # A second run only repeats the requests that never got a status.
    reconcile.reconcile_and_report(spark, fact, api, root, MONTH, CODES)
    assert sent[3:] == [0, 2, 0]
    other = fact.withColumn("tenant", F.lit("firm_b"))
    for month in (MONTH, dt.date(2024, 3, 1)):
        reconcile.reconcile_and_report(spark, other, api, root, month, {"firm_b": "SRV-FOLHA-B"})
    reports = sorted(str(p.relative_to(root)) for p in (tmp_path / "run").glob("*/reports/*/*"))
    assert reports == [f"{month}/reports/tenant={tenant}/report={report}"
                       for month, tenant in (("2024-02", "firm_a"), ("2024-02", "firm_b"),
                                             ("2024-03", "firm_b"))
                       for report in ("failed", "updated")]


def test_reports_are_written_per_tenant_and_report(spark, inputs, tmp_path):
    fact, replies = inputs
    reports = reconcile.outcome_reports(reconcile.classify_outcomes(spark, fact, replies, CODES))
    path = tmp_path / "reports"
    reconcile.write_reports(reports, str(path), ["firm_a"])
    folders = sorted(p.relative_to(path).as_posix() for p in path.glob("tenant=*/report=*"))
    assert folders == ["tenant=firm_a/report=failed", "tenant=firm_a/report=updated"]
    back = reconcile.read_reports(spark, str(path))
    assert back.columns == list(reconcile.REPORT_COLUMNS) and back.count() == reports.count()


def test_reports_as_csv_open_in_other_programs(spark, tmp_path):
    # Report rows made up for this test.
    row = ("firm_a", "failed", "012", 7, None, 'says "no", twice\nand again', "Etapa")
    schema = ("tenant string, report string, cnpj_cpf string, contrato long, folhas long, "
              "detalhe string, etapa string")
    for rows in ([row, (*row[:1], "updated", "9", 8, 3, None, None)], [row]):
        reconcile.write_reports(spark.createDataFrame(rows, schema), str(tmp_path), ["firm_a"], "csv")
        found = {}
        for folder in tmp_path.glob("tenant=*/report=*"):
            for file in folder.glob("*.csv"):
                with file.open(newline="") as lines:
                    found.setdefault(folder.name, []).extend(csv.DictReader(lines))
                    assert file.read_text().startswith("cnpj_cpf,contrato,folhas,detalhe,etapa\n")
        assert found["report=failed"] == [{"cnpj_cpf": "012", "contrato": "7", "folhas": "",
                                           "detalhe": row[5], "etapa": "Etapa"}]
        assert len(found["report=updated"]) == len(rows) - 1


class AcceptsEverything:
    """A transport whose every call succeeds."""

    def __call__(self, method, url, payload=None):
        return 200, "{}"


def test_a_contract_is_sent_again_when_its_quantity_returns_to_an_earlier_value(spark, tmp_path):
    def send(*quantities):
        rows = [("firm_a", f"client {i}", "1", "7", 70, f'{{"quant":{q}}}')
                for i, q in enumerate(quantities)]
        patched = spark.createDataFrame(rows, "tenant string, cliente string, cnpj_cpf string, "
                                              "contrato string, n_cod_ctr long, payload string")
        return reconcile.send_outbox(spark, reconcile.outbox_rows(patched), str(tmp_path / "r"),
                                     reconcile.upsert_api(AcceptsEverything(), "http://unused")).count()

    assert [send(5), send(6), send(5), send(5)] == [1, 2, 3, 3]
    # Two rows for one contract: the last client's quantity is sent, once.
    assert [send(5, 8), send(5, 8)] == [4, 4]


def test_contracts_are_sent_until_accepted(spark, inputs, tmp_path):
    fact, replies = inputs
    # Replies to the upserts below are made up for the test.
    answers = {10: [500, None, 200], 20: [429, 400], 40: [503]}
    upserts = spark.createDataFrame(
        [("firm_a", str(code), n + 1, status, f"reply {n + 1}")
         for code, statuses in answers.items() for n, status in enumerate(statuses)] * 2,
        "tenant string, request_key string, attempt int, status_code int, body string")
    api, root = reconcile.recorded_upsert_api(upserts), str(tmp_path / "run")

    def run():
        reconcile.reconcile_and_report(spark, fact, reconcile.recorded_contract_api(replies), root,
                                       MONTH, CODES, upserts=api)
        receipts = spark.read.parquet(f"{root}/receipts").collect()
        unsent = spark.read.parquet(f"{root}/2024-02/unsent").collect()
        return ({code: [r.status_code for r in sorted(receipts, key=lambda r: r.attempt)
                        if r.n_cod_ctr == code] for code in answers},
                {r.n_cod_ctr: r.attempts for r in unsent})

    # A refusal ends the attempts; 40 fails in a way that may pass, up to the last round.
    assert run() == ({10: [500, None, 200], 20: [429, 400], 40: [503, None, None, None]},
                     {20: 2, 40: 4})
    api = reconcile.upsert_api(AcceptsEverything(), "http://unused")
    sent, unsent = run()
    assert (sent[10], sent[20][2:], sent[40][4:], unsent) == ([500, None, 200], [200], [200], {})
    assert run() == (sent, {})
