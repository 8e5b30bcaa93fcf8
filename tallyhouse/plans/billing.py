"""Monthly payroll billing: billable payslips per client contract.

For each company with an open membership in a billed segment, the billing month ``M`` (the first
day of the month before the run date) counts

* ``employees`` - the distinct employees calculated in payroll periods starting exactly on ``M``;
* ``payments`` - the distinct contractor-payment keys of month ``M``.

Rows are grouped by segment, company name, and the contract and tax id read from the segment
note, so companies that share all three are billed together. Each tenant then turns the two
counts into billed units with its own rule:

* ``firm_a`` bills segment 19 as ``max(employees + payments, 2)``;
* ``firm_b`` bills segments 14, 17 and 18 per branch value ``v`` (employees, payments):
  ``max(v, 2)`` for 14, ``max(v, 1)`` for 17 and ``v`` for 18, dropping zero values of 18;
  segment 15 is never billed.

Scale: the employee-calculation table is by far the largest input. It is semi-joined to the
month's periods and reduced to distinct (company, employee) pairs before it meets the segment
rows, and the two counts are taken in one aggregation over a union (no employee x payment
fan-out). Distinct counting is two-level (partial then final), so a company holding a large
share of all rows is spread over many tasks by its employee codes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.codes import payment_key
from tallyhouse.functions.dates import as_date, previous_month_of
from tallyhouse.functions.text import note_cnpj, note_contract

GROUP_COLUMNS = ("segmento", "cliente", "contrato", "cnpj")
FACT_COLUMNS = ("empresa", "data_processamento", "data_inicial_folha", "cliente", "contrato",
                "cnpj", "folhas_apuradas")


@dataclass(frozen=True)
class TotalFloorRule:
    """Bill ``max(employees + payments, minimum)`` per group of the listed segments."""

    tenant: str
    segments: tuple[int, ...]
    minimum: int


@dataclass(frozen=True)
class BranchFloorRule:
    """Bill the sum over branch values ``v`` of ``max(v, minimum[segment])``.

    Segments listed in ``drop_zero`` drop a branch value of 0; segments in ``excluded`` are
    selected with the others and then never billed.
    """

    tenant: str
    minimums: dict = field(default_factory=dict)
    drop_zero: tuple[int, ...] = ()
    excluded: tuple[int, ...] = ()

    @property
    def segments(self) -> tuple[int, ...]:
        return tuple(sorted(set(self.minimums) | set(self.excluded)))


# The two tenants' billing rules: segment codes, minimums and tenant labels.
FIRM_A_RULE = TotalFloorRule(tenant="firm_a", segments=(19,), minimum=2)
FIRM_B_RULE = BranchFloorRule(tenant="firm_b", minimums={14: 2, 17: 1, 18: 0}, drop_zero=(18,),
                              excluded=(15,))
DEFAULT_RULES = (FIRM_A_RULE, FIRM_B_RULE)


def billed_segments(rules: Sequence = DEFAULT_RULES) -> list[int]:
    return sorted({s for r in rules for s in r.segments})


def note_fields(segments: DataFrame) -> DataFrame:
    """Contract number and tax id of every segment row, as the billing rules read the note."""
    note = F.col("observacaosegmento")
    return segments.select("codigoempresa", "seq", "observacaosegmento",
                           note_contract(note).alias("contrato"), note_cnpj(note).alias("cnpj"))


def billing_groups(company: DataFrame, segment: DataFrame, segments: Sequence[int]) -> DataFrame:
    """Open memberships of the billed segments with their billing group columns."""
    open_rows = (segment
                 .filter(F.col("codigosegmento").isin(list(segments))
                         & F.col("datafimsegmento").isNull())
                 .select("codigoempresa", F.col("codigosegmento").cast("int").alias("segmento"),
                         note_contract("observacaosegmento").alias("contrato"),
                         note_cnpj("observacaosegmento").alias("cnpj")))
    names = company.select("codigoempresa", F.col("nomeempresa").alias("cliente"))
    return open_rows.join(names, "codigoempresa", "inner")


def calculated_employees(period: DataFrame, calc: DataFrame,
                         months: Sequence[dt.date]) -> DataFrame:
    """Distinct ``(codigoempresa, month, member)``: employees calculated in periods starting on
    each month's first day."""
    return _calculations(period, calc, months).distinct()


def _calculations(period: DataFrame, calc: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    periods = (period.filter(F.col("datainicialfolha").isin([F.lit(m) for m in months]))
               .select("codigoempresa", "codigopercalculo",
                       F.col("datainicialfolha").alias("month"))
               .distinct())
    return (calc.select("codigoempresa", "codigopercalculo", "codigofunccontr")
            .join(periods, ["codigoempresa", "codigopercalculo"], "inner")
            .select("codigoempresa", "month", F.col("codigofunccontr").alias("member")))


def employee_sets(period: DataFrame, calc: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """The employees calculated per month and company as bitmaps: ``month, codigoempresa, part,
    members``.

    A part holds 64 neighbouring employee codes in one number, so the sets suit codes that count up
    within a company. Sets merge without counting anybody twice: a month's or a billing group's
    employees can be counted exactly without the calculations themselves. Numbers are merged by
    hash as the calculations are read, so no task has to sort them.
    """
    member = F.col("member").cast("bigint")
    bit = F.expr("shiftleft(1L, cast(member & 63 AS int))")
    return (_calculations(period, calc, months).filter(member.isNotNull())
            .groupBy("month", "codigoempresa", F.shiftright(member, 6).alias("part"))
            .agg(F.bit_or(bit).alias("members")))


def contractor_payments(payment: DataFrame, months: Sequence[dt.date],
                        key_separator: str = "") -> DataFrame:
    """Distinct ``(codigoempresa, month, member)``: contractor-payment keys of each month."""
    return (payment.filter(F.col("compet").isin([F.lit(m) for m in months]))
            .select("codigoempresa", F.col("compet").alias("month"),
                    payment_key("compet", "codigoterc", "seq", key_separator).alias("member"))
            .filter(F.col("member").isNotNull())
            .distinct())


def unit_counts_by_month(company: DataFrame, segment: DataFrame, period: DataFrame,
                         calc: DataFrame, payment: DataFrame, months: Sequence[dt.date],
                         segments: Sequence[int], key_separator: str = "") -> DataFrame:
    """``(month, segmento, cliente, contrato, cnpj, employees, payments)`` for every billing
    group and every listed month; a group with nothing in a month counts 0 and 0.

    ``key_separator`` separates the parts of the contractor-payment key; the default (none)
    counts (1, 23) and (12, 3) as one payment."""
    months = sorted(set(months))
    month_lits = [F.lit(m) for m in months]
    groups = billing_groups(company, segment, segments)

    employees = calculated_employees(period, calc, months)
    payments = contractor_payments(payment, months, key_separator)

    keys = [F.col(c) for c in GROUP_COLUMNS]
    no_employee = F.lit(None).cast("bigint").alias("employee")
    no_payment = F.lit(None).cast("string").alias("payment")
    every_month = groups.select(F.explode(F.array(*month_lits)).alias("month"), *keys,
                                no_employee, no_payment)
    employee_rows = groups.join(employees, "codigoempresa").select(
        "month", *keys, F.col("member").alias("employee"), no_payment)
    payment_rows = groups.join(payments, "codigoempresa").select(
        "month", *keys, no_employee, F.col("member").alias("payment"))

    stacked = every_month.unionByName(employee_rows).unionByName(payment_rows)
    return (stacked.groupBy("month", *GROUP_COLUMNS)
            .agg(F.count_distinct("employee").alias("employees"),
                 F.count_distinct("payment").alias("payments")))


def unit_counts_from_sets(company: DataFrame, segment: DataFrame, sets: DataFrame,
                          payment: DataFrame, months: Sequence[dt.date],
                          segments: Sequence[int], key_separator: str = "") -> DataFrame:
    """Like :func:`unit_counts_by_month`, from stored :func:`employee_sets`."""
    months = sorted(set(months))
    groups = billing_groups(company, segment, segments)
    keys = ["month", *GROUP_COLUMNS]
    none = F.lit(0).cast("bigint")
    merged = (groups.join(sets.filter(F.col("month").isin([F.lit(m) for m in months])), "codigoempresa")
              .groupBy(*keys, "part").agg(F.bit_or("members").alias("members")))
    payments = groups.join(contractor_payments(payment, months, key_separator), "codigoempresa") \
        .groupBy(*keys).agg(F.count_distinct("member").alias("payments"))
    every_month = groups.select(F.explode(F.array(*[F.lit(m) for m in months])).alias("month"),
                                *GROUP_COLUMNS)
    return (merged.select(*keys, F.bit_count("members").cast("bigint").alias("employees"),
                          none.alias("payments"))
            .unionByName(payments.select(*keys, none.alias("employees"), "payments"))
            .unionByName(every_month.select(*keys, none.alias("employees"), none.alias("payments")))
            .groupBy(*keys).agg(F.sum("employees").alias("employees"),
                                F.sum("payments").alias("payments")))


def billing_unit_counts(company: DataFrame, segment: DataFrame, period: DataFrame,
                        calc: DataFrame, payment: DataFrame, month: dt.date,
                        segments: Sequence[int] | None = None) -> DataFrame:
    """Per billing group and segment: distinct employees and distinct payments in ``month``."""
    segments = segments or billed_segments()
    counts = unit_counts_by_month(company, segment, period, calc, payment, [month], segments)
    return counts.select(F.col("segmento").cast("int"), "cliente", "contrato", "cnpj",
                         F.col("employees").cast("bigint"), F.col("payments").cast("bigint"))


def unbilled_companies(company: DataFrame, segment: DataFrame, period: DataFrame,
                       calc: DataFrame, payment: DataFrame, month: dt.date,
                       rules: Sequence = DEFAULT_RULES) -> DataFrame:
    """Companies with employees or contractor payments in ``month`` and no open membership of a
    segment that a rule charges.

    ``open_segments`` are the codes of the company's open memberships; ``billing_ended`` is the
    latest end of its memberships in charged segments. Companies are told apart by code alone.
    """
    charged = F.col("codigosegmento").isin(charged_segments(rules))
    is_open = F.col("datafimsegmento").isNull()

    def members(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("codigoempresa").agg(F.count("member").alias(name))

    memberships = segment.groupBy("codigoempresa").agg(
        F.sort_array(F.collect_set(F.when(is_open, F.col("codigosegmento").cast("int"))))
        .alias("open_segments"),
        F.bool_or(F.coalesce(is_open & charged, F.lit(False))).alias("billed"),
        F.max(F.when(charged, F.col("datafimsegmento").cast("date"))).alias("billing_ended"))
    found = (company.select("codigoempresa", "nomeempresa")
             .join(members(calculated_employees(period, calc, [month]), "employees"),
                   "codigoempresa", "left")
             .join(members(contractor_payments(payment, [month]), "payments"),
                   "codigoempresa", "left")
             .join(memberships, "codigoempresa", "left")
             .na.fill(0, ["employees", "payments"]).na.fill(False, ["billed"]))
    return found.filter(~F.col("billed") & (F.col("employees") + F.col("payments") > 0)).select(
        "codigoempresa", "nomeempresa", "employees", "payments",
        F.coalesce("open_segments", F.array().cast("array<int>")).alias("open_segments"),
        "billing_ended")


def charged_segments(rules: Sequence = DEFAULT_RULES) -> list[int]:
    """Segments that a rule turns into billed units."""
    return sorted({s for r in rules for s in r.segments if s not in getattr(r, "excluded", ())})


def billing_readiness(company: DataFrame, segment: DataFrame, period: DataFrame, calc: DataFrame,
                      month: dt.date, rules: Sequence = DEFAULT_RULES) -> DataFrame:
    """Billed companies that would be charged too little if ``month`` were billed now.

    ``employees`` and ``employees_before`` are the employees that billing counts in the month and in
    the one before; ``overlooked`` were calculated for the month, but in periods that billing does
    not look at; ``open_periods`` are the month's periods not yet closed. Listed are companies
    with open periods or overlooked employees, and those whose employees are all gone.
    """
    month, before = as_date(month), previous_month_of(month)
    start, of_month = F.col("datainicialfolha"), F.trunc("compet", "month") == F.lit(month)

    def known(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    periods = period.select(
        "codigoempresa", "codigopercalculo", known(start == F.lit(month)).alias("now"),
        known(start == F.lit(before)).alias("earlier"), known(of_month).alias("meant"),
        (known(of_month) & ~known(F.col("fechado") == 1)).alias("open")).distinct()
    people = (calc.select("codigoempresa", "codigopercalculo", "codigofunccontr")
              .join(periods.filter("now OR earlier OR meant"), ["codigoempresa", "codigopercalculo"])
              .filter("codigofunccontr IS NOT NULL").groupBy("codigoempresa", "codigofunccontr")
              .agg(*[F.bool_or(c).alias(c) for c in ("now", "earlier", "meant")])
              .groupBy("codigoempresa").agg(
                  F.count_if("now").alias("employees"), F.count_if("earlier").alias("employees_before"),
                  F.count_if(F.expr("meant AND NOT now")).alias("overlooked")))
    not_closed = periods.filter("open").groupBy("codigoempresa").agg(
        F.count_distinct("codigopercalculo").alias("open_periods"))
    billed = segment.filter(F.col("codigosegmento").isin(charged_segments(rules))
                            & F.col("datafimsegmento").isNull())
    counts = ["employees", "employees_before", "overlooked", "open_periods"]
    return (company.join(billed, "codigoempresa", "left_semi").join(people, "codigoempresa", "left")
            .join(not_closed, "codigoempresa", "left").na.fill(0, counts)
            .select("codigoempresa", "nomeempresa", *counts)
            .filter("open_periods > 0 OR overlooked > 0 OR (employees = 0 AND employees_before > 0)"))


def _processing_date(month_col: Column, processing_date: dt.date | None) -> Column:
    if processing_date is not None:
        return F.lit(processing_date)
    return F.date_add(F.add_months(month_col, 1), 17)


def _contributions(rule) -> list[Column]:
    """Billed-unit contributions of one counts row under ``rule``, as ``(tenant, units)``
    structs; a contribution that does not apply is NULL."""
    seg, e, p = F.col("segmento"), F.col("employees"), F.col("payments")

    def value(cond: Column, units: Column) -> Column:
        return F.when(cond, F.struct(F.lit(rule.tenant).alias("tenant"),
                                     units.cast("bigint").alias("units")))

    if isinstance(rule, TotalFloorRule):
        return [value(seg.isin(list(rule.segments)),
                      F.greatest(e + p, F.lit(rule.minimum)))]
    out = []
    for branch in (e, p):
        for code, minimum in sorted(rule.minimums.items()):
            if code in rule.excluded:
                continue
            cond = seg == F.lit(code)
            if code in rule.drop_zero:
                cond = cond & (branch != 0)
            out.append(value(cond, F.greatest(branch, F.lit(minimum))))
    return out


def apply_rules(counts: DataFrame, rules: Sequence = DEFAULT_RULES,
                processing_date: dt.date | None = None) -> DataFrame:
    """Billed units of every rule's tenant from monthly unit counts (columns of
    :func:`unit_counts_by_month`), in one pass over the counts.

    Each counts row yields its contributions under every rule; a billing group gets a row per
    tenant with at least one contribution. ``processing_date`` stamps ``data_processamento``;
    when ``None`` each month is stamped with its own run date, the 18th of the following month.
    """
    candidates = [c for rule in rules for c in _contributions(rule)]
    parts = (counts
             .select("month", "cliente", "contrato", "cnpj",
                     F.explode(F.filter(F.array(*candidates), lambda c: c.isNotNull()))
                     .alias("c"))
             .groupBy(F.col("c.tenant").alias("empresa"), "month", "cliente", "contrato", "cnpj")
             .agg(F.sum("c.units").alias("folhas_apuradas")))
    return parts.select(
        "empresa",
        _processing_date(F.col("month"), processing_date).alias("data_processamento"),
        F.col("month").alias("data_inicial_folha"),
        "cliente", "contrato", "cnpj",
        F.col("folhas_apuradas").cast("bigint").alias("folhas_apuradas"))


def apply_rule(counts: DataFrame, rule, processing_date: dt.date | None = None) -> DataFrame:
    """Billed units of one tenant from monthly unit counts."""
    return apply_rules(counts, [rule], processing_date)


def billing_fact(company: DataFrame, segment: DataFrame, period: DataFrame, calc: DataFrame,
                 payment: DataFrame, months: Sequence[dt.date], rules: Sequence = DEFAULT_RULES,
                 processing_date: dt.date | None = None) -> DataFrame:
    """Billing fact rows of every rule's tenant for every listed month, from one shared count
    and one pass of the rules over it (the large inputs are read once for all tenants)."""
    counts = unit_counts_by_month(company, segment, period, calc, payment, months,
                                  billed_segments(rules))
    return apply_rules(counts, rules, processing_date)


def month_over_month(fact: DataFrame) -> DataFrame:
    """Each billing fact row with the same client contract's units of the calendar month
    before (NULL when that month has no row) and the change. The window is partitioned by
    tenant and client contract, so each partition holds one contract's months only."""
    keys = ["empresa", "cliente", "contrato", "cnpj"]
    by_contract = Window.partitionBy(*keys).orderBy("data_inicial_folha")
    month = F.col("data_inicial_folha")
    prev_month = F.lag(month).over(by_contract)
    prev_units = F.when(prev_month == F.add_months(month, -1),
                        F.lag("folhas_apuradas").over(by_contract))
    return (fact.select(*keys, "data_inicial_folha", "folhas_apuradas",
                        prev_units.cast("bigint").alias("folhas_mes_anterior"))
            .select("empresa", "data_inicial_folha", "cliente", "contrato", "cnpj",
                    "folhas_apuradas", "folhas_mes_anterior",
                    (F.col("folhas_apuradas") - F.col("folhas_mes_anterior"))
                    .cast("bigint").alias("variacao")))


def month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first``'s month to ``last``'s month."""
    months, m = [], first.replace(day=1)
    while m <= last:
        months.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def payroll_months(period: DataFrame) -> list[dt.date]:
    """Every month from the earliest to the latest ``compet`` on record (a two-value action)."""
    bounds = period.agg(F.min("compet").alias("lo"), F.max("compet").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    return month_range(bounds["lo"], bounds["hi"])
