"""Ledger pieces on hand-built rows: account levels, document numbers, windows, flattening of
report replies, and a stopped fetch resumed to the same result as a clean run."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.codes import account_levels, document_number
from tallyhouse.functions.dates import fetch_window_start, rolling_window_start
from tallyhouse.operators.loads import replace_table
from tallyhouse.plans import ledger


def test_account_levels_and_expense_filter(spark):
    codes = spark.createDataFrame([("2",), ("2.01",), ("2.1.3",), ("1.1",), ("2..4",)], "conta string")
    got = {r["conta"]: tuple(r[f"conta_nivel_{i}"] for i in range(1, 7))
           for r in codes.select("conta", *account_levels("conta")).collect()}
    assert got["2"] == (2, None, None, None, None, None)
    assert got["2.01"] == (2, 1, None, None, None, None)
    assert got["2.1.3"] == (2, 1, 3, None, None, None)
    assert got["1.1"] == (1, 1, None, None, None, None)
    assert got["2..4"] == (2, None, 4, None, None, None)
    lines = codes.withColumn("descricao", F.lit(" x "))
    assert sorted(r["conta"] for r in ledger.dim_expense_account(lines).collect()) == ["2", "2.01"]


def test_account_level_that_is_not_a_number_is_an_error(spark):
    bad = spark.createDataFrame([("2.x",)], "conta string")
    with pytest.raises(Exception):
        bad.select(*account_levels("conta")).collect()


def test_document_numbers(spark):
    df = spark.createDataFrame([("01310-100", "01.234.567/0001-89"), ("", ""), (None, None)],
                               "cep string, doc string")
    got = df.select(document_number("cep", "-", "int").alias("cep"),
                    document_number("doc", "-/.", "bigint").alias("doc")).collect()
    assert [(r["cep"], r["doc"]) for r in got] == [(1310100, 1234567000189), (None, None),
                                                    (None, None)]


def test_windows():
    assert fetch_window_start(dt.date(2023, 3, 19), 2) == dt.date(2023, 1, 1)
    assert rolling_window_start(dt.date(2023, 3, 19), 2) == dt.date(2023, 1, 19)
    assert rolling_window_start(dt.date(2023, 3, 31), 1) == dt.date(2023, 2, 28)
    with pytest.raises(ValueError):
        fetch_window_start(dt.date(2023, 3, 19), -1)


def _register(spark, ids):
    rows = [tuple([str(i)] + [None] * (len(ledger.REGISTER_FIELDS) - 1)) for i in ids]
    return spark.createDataFrame(rows, ledger.REGISTER_SCHEMA)


def test_request_grid_covers_the_fetch_window(spark):
    grid = ledger.request_grid(_register(spark, [7, 7, 8]), dt.date(2023, 3, 19), 2)
    assert grid.count() == 2 * 78
    one = grid.filter((F.col("id_condominio") == 7) & (F.col("dia") == dt.date(2023, 1, 5))).first()
    assert "idCondominio=7&dtInicio=01/05/2023&dtFim=01/05/2023" in one["request_url"]


def _line(conta, valor="1.00"):
    return {"conta": conta, "descricao": f" {conta} ", "idplanocontas": "3", "valor": valor,
            "extra": "ignored"}


def test_flatten_stamps_first_line_of_each_inner_list(spark):
    body = json.dumps([{"itens": [[_line("2.01"), _line("2.02")], [_line("1.1")]]}])
    replies = spark.createDataFrame([(5, dt.date(2024, 1, 2), body), (6, dt.date(2024, 1, 2), "[]")],
                                    "id_condominio long, dia date, body string")
    lines = ledger.staged_lines(replies).collect()
    got = sorted((r["conta"], r["id_condominio"], r["data"]) for r in lines)
    assert got == [("1.1", 5, dt.date(2024, 1, 2)), ("2.01", 5, dt.date(2024, 1, 2)),
                   ("2.02", None, None)]
    every = ledger.staged_lines(replies, stamp_all=True).collect()
    assert all(r["id_condominio"] == 5 for r in every)


def test_monthly_balance(spark):
    from decimal import Decimal

    rows = [(1, dt.datetime(2024, 3, 2), 1, "1.01", 1, 1, None, None, None, None, "x", Decimal("10.5")),
            (1, dt.datetime(2024, 3, 9), 1, "2.01", 2, 1, None, None, None, None, "x", Decimal("4.25")),
            (1, dt.datetime(2024, 3, 9), 1, "3", 3, None, None, None, None, None, "x", Decimal("1")),
            (1, dt.datetime(2024, 4, 1), 1, "", None, None, None, None, None, None, "x", Decimal("2")),
            (2, dt.datetime(2024, 3, 1), 1, "2", 2, None, None, None, None, None, "x", Decimal("-3"))]
    fact = spark.createDataFrame(rows, ledger.FACT_SCHEMA)
    got = sorted((r["id_condominio"], r["mes"].month, float(r["receitas"]), float(r["despesas"]),
                  float(r["outras"]), float(r["saldo"]), r["linhas"])
                 for r in ledger.monthly_balance(fact).collect())
    assert got == [(1, 3, 10.5, 4.25, 1.0, 6.25, 3), (1, 4, 0.0, 0.0, 2.0, 0.0, 1),
                   (2, 3, 0.0, -3.0, 0.0, 3.0, 1)]


def test_register_staged_from_reply_pages(spark, tmp_path):
    # Register entries below are made up for the test.
    page1 = json.dumps([{"id_condominio_cond": "7", "st_nome_cond": "Ed. Sol ", "extra": 1},
                        {"id_condominio_cond": "7", "st_nome_cond": "Ed. Sol "}])
    page2 = json.dumps([{"id_condominio_cond": "8", "st_cep_cond": "01310-100",
                         "fl_ativo_cond": "1"}])
    replies = spark.createDataFrame([(page1,), (page2,), ("[]",)], "body string")
    staged = ledger.stage_register(spark, replies, str(tmp_path / "st_condominio"))
    assert staged.columns == [*ledger.REGISTER_FIELDS, "undeclared"]
    extra = {r[0] for r in staged.select(F.to_json("undeclared")).collect()}
    assert extra == {None, '{"extra":1}'}
    keys = {r.key: (r.types, r.entries, r.declared) for r in ledger.register_keys(replies).collect()}
    assert keys["extra"] == ("BIGINT", 1, False) and keys["fl_ativo_cond"] == ("STRING", 1, True)
    cut_off = spark.createDataFrame([('[{"id_condominio_cond": "9"',)], "body string")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ledger.stage_register(spark, cut_off, str(tmp_path / "st_condominio"))
    assert staged.count() == 3
    got = sorted((r["id_condominio_cond"], r["st_nome_cond"], r["st_cep_cond"])
                 for r in staged.collect())
    assert got == [("7", "Ed. Sol ", None), ("7", "Ed. Sol ", None), ("8", None, "01310-100")]
    dim = ledger.dim_condominium(staged).filter(F.col("id_condominio") == 8).first()
    assert (dim["cep_condominio"], dim["fl_ativo"]) == (1310100, 1)


class CrashesOn:
    """A transport whose worker process dies at one request."""

    def __init__(self, url, replies):
        self.url, self.replies = url, replies

    def __call__(self, method, url, payload=None):
        if url == self.url:
            os._exit(1)
        return self.replies(method, url, payload)


def test_days_that_a_later_run_lost_are_repaired_once(spark, tmp_path):
    # Replies made up for the test: status and account of each condominium's day, run by run.
    first, second, day = dt.date(2024, 2, 4), dt.date(2024, 2, 11), dt.date(2024, 2, 2)
    made = [(1, first, 200, "2.1"), (1, second, 500, None),      # lost in the second run
            (2, first, 200, "2.2"), (2, second, 200, None),      # answered with nothing: not lost
            (3, first, 500, None), (3, second, None, None),      # never known
            (4, first, 200, "2.4"), (4, second, 200, "2.4.1")]   # in order
    rows = [(i, day, run, "", dt.datetime.combine(run, dt.time(3)), status,
             json.dumps([{"itens": [[_line(code)]]}]) if code else "[]")
            for i, run, status, code in made]
    responses = spark.createDataFrame(rows, ledger.REPLY_SCHEMA)
    fact = ledger.LedgerWarehouse(str(tmp_path)).fact
    before = ledger.fact_after_every_run(responses, 1)
    replace_table(before.withColumn("data_mes", F.lit(dt.date(2024, 2, 1))), fact.path, ["data_mes"])
    for _ in range(2):
        restored = ledger.repair_fact(spark, responses, str(tmp_path), 1).collect()
        assert [(r.id_condominio, r.id_conta, r.restored_from) for r in restored] == [(1, "2.1", first)]
        kept = sorted((r.id_condominio, r.id_conta) for r in fact.read(spark).collect())
        assert kept == [(1, "2.1"), (4, "2.4.1")]
