"""Every job's result against an independently written DuckDB query over the same tables.

Each pair is a run function of ``tallyhouse.runs`` and the reference SQL kept beside it. Both
the regular tables and the small table set with nulls, repeated rows and repeated keys are
checked.
"""

from __future__ import annotations

import pytest

from tallyhouse.runs import clients, contracts, ledger, payroll, sources
from tests.compare import assert_same

PAIRS = {
    "billing_unit_counts": (payroll.billing_unit_counts, payroll.BILLING_UNIT_COUNTS_SQL),
    "fact_billing_total_floor": (payroll.fact_billing_total_floor,
                                 payroll.FACT_BILLING_TOTAL_FLOOR_SQL),
    "fact_billing_branch_floor": (payroll.fact_billing_branch_floor,
                                  payroll.FACT_BILLING_BRANCH_FLOOR_SQL),
    "billing_backfill": (payroll.billing_backfill, payroll.BILLING_BACKFILL_SQL),
    "billing_month_over_month": (payroll.billing_month_over_month,
                                 payroll.BILLING_MONTH_OVER_MONTH_SQL),
    "note_fields": (payroll.note_fields, payroll.NOTE_FIELDS_SQL),
    "replace_period": (payroll.replace_period, payroll.REPLACE_PERIOD_SQL),
    "payroll_load": (payroll.payroll_load, payroll.PAYROLL_LOAD_SQL),
    "stamped_snapshot": (payroll.stamped_snapshot, payroll.STAMPED_SNAPSHOT_SQL),
    "dim_company": (payroll.dim_company, payroll.DIM_COMPANY_SQL),
    "dim_company_segment": (payroll.dim_company_segment, payroll.DIM_COMPANY_SEGMENT_SQL),
    "dim_contractor_payment": (payroll.dim_contractor_payment, payroll.DIM_CONTRACTOR_PAYMENT_SQL),
    "dim_payroll_period": (payroll.dim_payroll_period, payroll.DIM_PAYROLL_PERIOD_SQL),
    "dim_employee_calculation": (payroll.dim_employee_calculation,
                                 payroll.DIM_EMPLOYEE_CALCULATION_SQL),
    "dim_establishment": (payroll.dim_establishment, payroll.DIM_ESTABLISHMENT_SQL),
    "dim_employee_location": (payroll.dim_employee_location, payroll.DIM_EMPLOYEE_LOCATION_SQL),
    "dim_user": (payroll.dim_user, payroll.DIM_USER_SQL),
    "workforce_load": (payroll.workforce_load, payroll.WORKFORCE_LOAD_SQL),
    "unbilled_payroll": (payroll.unbilled_payroll, payroll.UNBILLED_PAYROLL_SQL),
    "contract_lookups": (contracts.contract_lookups, contracts.CONTRACT_LOOKUPS_SQL),
    "contract_value_preview": (contracts.contract_value_preview, contracts.CONTRACT_VALUE_PREVIEW_SQL),
    "ledger_run_changes": (ledger.ledger_run_changes, ledger.LEDGER_RUN_CHANGES_SQL),
    "ledger_repair": (ledger.ledger_repair, ledger.LEDGER_REPAIR_SQL),
    "expense_benchmark": (ledger.expense_benchmark, ledger.EXPENSE_BENCHMARK_SQL),
    "billing_readiness": (payroll.billing_readiness, payroll.BILLING_READINESS_SQL),
    "client_overview": (payroll.client_overview, payroll.CLIENT_OVERVIEW_SQL),
    "stale_contracts": (contracts.stale_contracts, contracts.STALE_CONTRACTS_SQL),
    "contract_listing": (contracts.contract_listing, contracts.CONTRACT_LISTING_SQL),
    "service_lookup": (contracts.service_lookup, contracts.SERVICE_LOOKUP_SQL),
    "contract_match": (contracts.contract_match, contracts.CONTRACT_MATCH_SQL),
    "classify_outcomes": (contracts.classify_outcomes, contracts.CLASSIFY_OUTCOMES_SQL),
    "contract_reconciliation": (contracts.contract_reconciliation,
                                contracts.CONTRACT_RECONCILIATION_SQL),
    "rest_upsert": (contracts.rest_upsert, contracts.REST_UPSERT_SQL),
    "rest_snapshot": (ledger.rest_snapshot, ledger.REST_SNAPSHOT_SQL),
    "outcome_reports": (contracts.outcome_reports, contracts.OUTCOME_REPORTS_SQL),
    "run_summary": (contracts.run_summary, contracts.RUN_SUMMARY_SQL),
    "clients_load": (clients.clients_load, clients.CLIENTS_LOAD_SQL),
    "dim_client": (clients.dim_client, clients.DIM_CLIENT_SQL),
    "dim_tax_regime": (clients.dim_tax_regime, clients.DIM_TAX_REGIME_SQL),
    "bridge_client_attribute": (clients.bridge_client_attribute,
                                clients.BRIDGE_CLIENT_ATTRIBUTE_SQL),
    "dim_attribute_group": (clients.dim_attribute_group, clients.DIM_ATTRIBUTE_GROUP_SQL),
    "dim_attribute": (clients.dim_attribute, clients.DIM_ATTRIBUTE_SQL),
    "dim_department": (clients.dim_department, clients.DIM_DEPARTMENT_SQL),
    "bridge_client_service": (clients.bridge_client_service, clients.BRIDGE_CLIENT_SERVICE_SQL),
    "dim_service": (clients.dim_service, clients.DIM_SERVICE_SQL),
    "ledger_load": (ledger.ledger_load, ledger.LEDGER_LOAD_SQL),
    "dim_condominium": (ledger.dim_condominium, ledger.DIM_CONDOMINIUM_SQL),
    "ledger_request_grid": (ledger.ledger_request_grid, ledger.LEDGER_REQUEST_GRID_SQL),
    "ledger_fetch": (ledger.ledger_fetch, ledger.LEDGER_FETCH_SQL),
    "ledger_resume": (ledger.ledger_resume, ledger.LEDGER_RESUME_SQL),
    "ledger_staging": (ledger.ledger_staging, ledger.LEDGER_STAGING_SQL),
    "dim_expense_account": (ledger.dim_expense_account, ledger.DIM_EXPENSE_ACCOUNT_SQL),
    "fact_ledger": (ledger.fact_ledger, ledger.FACT_LEDGER_SQL),
    "ledger_backfill": (ledger.ledger_backfill, ledger.LEDGER_BACKFILL_SQL),
    "ledger_monthly_balance": (ledger.ledger_monthly_balance, ledger.LEDGER_MONTHLY_BALANCE_SQL),
    "ledger_response_stream": (ledger.ledger_response_stream, ledger.LEDGER_RESPONSE_STREAM_SQL),
    "ledger_failed_requests": (ledger.ledger_failed_requests, ledger.LEDGER_FAILED_REQUESTS_SQL),
    "delete_where": (ledger.delete_where, ledger.DELETE_WHERE_SQL),
    "replace_date_range": (ledger.replace_date_range, ledger.REPLACE_DATE_RANGE_SQL),
    "jdbc_snapshot": (sources.jdbc_snapshot, sources.JDBC_SNAPSHOT_SQL),
    "jdbc_partitioned_snapshot": (sources.jdbc_partitioned_snapshot,
                                  sources.JDBC_PARTITIONED_SNAPSHOT_SQL),
    "jdbc_query_scan": (sources.jdbc_query_scan, sources.JDBC_QUERY_SCAN_SQL),
    "table_row_count": (sources.table_row_count, sources.TABLE_ROW_COUNT_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, sf01, name):
    run, sql = PAIRS[name]
    assert_same(run(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    run, sql = PAIRS[name]
    assert_same(run(spark, odd), odd, sql)


def test_twelve_tables_are_counted(spark, sf01):
    counted = {r.table_name for r in sources.table_row_count(spark, sf01).collect()}
    assert counted == {
        "condo_register", "ledger_responses", "firm_clients", "client_attributes", "client_services",
        "client_departments", "payroll_company", "company_segment", "payroll_period",
        "employee_calc", "contractor_payment", "contract_responses"}
