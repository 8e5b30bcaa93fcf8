"""Billing rules on hand-built payroll rows: minimums, exclusions, grouping and note parsing."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyhouse.plans import billing

MONTH = dt.date(2024, 2, 1)
NEXT_MONTH = dt.date(2024, 3, 1)


def _tables(spark, companies):
    """``companies``: (code, name, [(segment, note, ended)], employees, payments) where
    employees and payments are counts of distinct members in the billing month."""
    comp, seg, per, calc, pay = [], [], [], [], []
    for code, name, segments, employees, payments in companies:
        comp.append((code, name))
        for i, (segment, note, ended) in enumerate(segments):
            seg.append((code, i + 1, segment, note, dt.datetime(2023, 1, 1) if ended else None))
        per.append((code, 1, MONTH))
        calc.extend((code, 1, 100 + e) for e in range(employees))
        pay.extend((code, 500 + p, MONTH, 1) for p in range(payments))
    return (spark.createDataFrame(comp, "codigoempresa long, nomeempresa string"),
            spark.createDataFrame(seg, "codigoempresa long, seq int, codigosegmento int, "
                                       "observacaosegmento string, datafimsegmento timestamp_ntz"),
            spark.createDataFrame(per, "codigoempresa long, codigopercalculo long, "
                                       "datainicialfolha date"),
            spark.createDataFrame(calc, "codigoempresa long, codigopercalculo long, "
                                        "codigofunccontr long"),
            spark.createDataFrame(pay, "codigoempresa long, codigoterc long, compet date, "
                                       "seq int"))


def _units(spark, companies, rule):
    fact = billing.billing_fact(*_tables(spark, companies), [MONTH], [rule], dt.date(2024, 3, 18))
    return {r["cliente"]: r["folhas_apuradas"] for r in fact.collect()}


def _note(n):
    return f"Contrato:{n:04d},CNPJ:{n:014d}"


UNIT_CASES = [
    # (segment, employees, payments, billed units or None for no row)
    (19, 0, 0, 2), (19, 1, 1, 2), (19, 3, 3, 6),
    (14, 0, 0, 4), (14, 3, 0, 5), (17, 0, 0, 2), (17, 3, 0, 4),
    (18, 0, 0, None), (18, 3, 0, 3), (15, 5, 5, None),
]


@pytest.mark.parametrize("segment,employees,payments,units", UNIT_CASES)
def test_minimums_per_segment(spark, segment, employees, payments, units):
    rule = billing.FIRM_A_RULE if segment == 19 else billing.FIRM_B_RULE
    got = _units(spark, [(1, "c1", [(segment, _note(1), False)], employees, payments)], rule)
    assert got.get("c1") == units


def test_two_open_segments_with_one_note_bill_both(spark):
    got = _units(spark, [(1, "c1", [(14, _note(1), False), (17, _note(1), False)], 3, 0)],
                 billing.FIRM_B_RULE)
    assert got == {"c1": 9}


def test_ended_segment_gives_no_row(spark):
    got = _units(spark, [(1, "c1", [(19, _note(1), True)], 4, 0)], billing.FIRM_A_RULE)
    assert got == {}


def test_companies_sharing_name_and_note_are_one_group(spark):
    # Both companies list employee code 100, which counts once for the group.
    got = _units(spark, [(1, "grupo", [(19, _note(1), False)], 2, 0),
                         (2, "grupo", [(19, _note(1), False)], 3, 0)], billing.FIRM_A_RULE)
    assert got == {"grupo": 3}


def test_period_and_payment_rules(spark):
    comp = spark.createDataFrame([(1, "c1")], "codigoempresa long, nomeempresa string")
    seg = spark.createDataFrame([(1, 1, 19, _note(1), None)],
                                "codigoempresa long, seq int, codigosegmento int, "
                                "observacaosegmento string, datafimsegmento timestamp_ntz")
    per = spark.createDataFrame(
        [(1, 1, MONTH), (1, 2, MONTH), (1, 3, dt.date(2024, 2, 2)), (1, 4, NEXT_MONTH)],
        "codigoempresa long, codigopercalculo long, datainicialfolha date")
    # Employee 7 is in two periods of the month; 8 only in a period starting on the 2nd;
    # 9 only in the next month.
    calc = spark.createDataFrame([(1, 1, 7), (1, 2, 7), (1, 3, 8), (1, 4, 9), (1, 2, 10)],
                                 "codigoempresa long, codigopercalculo long, codigofunccontr long")
    # (1, 23) and (12, 3) give the same key; a NULL sequence gives none.
    pay = spark.createDataFrame(
        [(1, 1, MONTH, 23), (1, 12, MONTH, 3), (1, 5, MONTH, None), (1, 6, NEXT_MONTH, 1)],
        "codigoempresa long, codigoterc long, compet date, seq int")
    counts = billing.billing_unit_counts(comp, seg, per, calc, pay, MONTH).collect()
    assert [(r["employees"], r["payments"]) for r in counts] == [(2, 1)]


NOTE_CASES = [
    ("Contrato:2022/001,CNPJ:11.111.111/0001-11", "2022/001", "11.111.111/0001-11"),
    ("Contrato: 7, CNPJ: 22", " 7", " 22"),
    ("x Contrato:77,CNPJ:33", "77,C", "33"),
    ("Contrato:88,sem cadastro", "88", "rato:88,sem cadastro"),
    ("Contrato:,CNPJ:55", "", "55"),
    ("Contrato:99 CNPJ:44", None, "44"),
    (None, None, None),
]


def test_note_fields(spark):
    rows = spark.createDataFrame([(i, i, n) for i, (n, _, _) in enumerate(NOTE_CASES)],
                                 "codigoempresa long, seq int, observacaosegmento string")
    got = {r["seq"]: (r["contrato"], r["cnpj"]) for r in billing.note_fields(rows).collect()}
    assert got == {i: (c, t) for i, (_, c, t) in enumerate(NOTE_CASES)}


def test_backfill_stamps_each_month_with_its_own_run_date(spark):
    tables = _tables(spark, [(1, "c1", [(19, _note(1), False)], 1, 0)])
    months = [dt.date(2024, 1, 1), MONTH]
    fact = billing.billing_fact(*tables, months, [billing.FIRM_A_RULE], None)
    got = sorted((r["data_inicial_folha"], r["data_processamento"], r["folhas_apuradas"])
                 for r in fact.collect())
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, 2, 18), 2),
                   (MONTH, dt.date(2024, 3, 18), 2)]


def test_month_range_covers_every_month():
    assert billing.month_range(dt.date(2023, 11, 5), dt.date(2024, 2, 1)) == [
        dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]


def test_payment_key_separator_keeps_pairs_apart(spark):
    from tallyhouse.functions.codes import payment_key

    df = spark.createDataFrame([(MONTH, 1, 23), (MONTH, 12, 3), (MONTH, 5, None)],
                               "compet date, terc long, seq int")
    plain = [r[0] for r in df.select(payment_key("compet", "terc", "seq")).collect()]
    apart = [r[0] for r in df.select(payment_key("compet", "terc", "seq", "|")).collect()]
    assert plain == ["2024-02-01123", "2024-02-01123", None]
    assert apart == ["2024-02-01|1|23", "2024-02-01|12|3", None]


def test_month_over_month_needs_the_calendar_month_before(spark):
    from tallyhouse.plans.payroll import FACT_SCHEMA

    rows = [("firm_a", dt.date(2024, 2, 18), dt.date(2024, 1, 1), "c", "1", None, 4),
            ("firm_a", dt.date(2024, 3, 18), dt.date(2024, 2, 1), "c", "1", None, 6),
            ("firm_a", dt.date(2024, 5, 18), dt.date(2024, 4, 1), "c", "1", None, 5),
            ("firm_b", dt.date(2024, 3, 18), dt.date(2024, 2, 1), "c", "1", None, 2)]
    got = billing.month_over_month(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert sorted((r["empresa"], r["data_inicial_folha"].month, r["folhas_mes_anterior"],
                   r["variacao"]) for r in got) == [
        ("firm_a", 1, None, None), ("firm_a", 2, 4, 2), ("firm_a", 4, None, None),
        ("firm_b", 2, None, None)]
