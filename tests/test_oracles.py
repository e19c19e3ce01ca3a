"""Each query with reference SQL must return exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from lastro.plans import address, audits, company, ingest, jobs, raw, refresh, reports, statements, warehouse
from lastro.streaming import branches as branch_stream
from lastro.streaming import feeds as feed_stream

from .oracle_support import compare, duck

CASES = [
    ("load_mark", warehouse.load_mark, warehouse.LOAD_MARK_SQL),
    ("load_mark_advance", warehouse.load_mark_advance, warehouse.LOAD_MARK_ADVANCE_SQL),
    ("raw_row_counts", raw.raw_row_counts, raw.RAW_ROW_COUNTS_SQL),
    ("latest_snapshot_dates", raw.latest_snapshot_dates, raw.LATEST_SNAPSHOT_DATES_SQL),
    ("raw_fill_rate", raw.raw_fill_rate, raw.RAW_FILL_RATE_SQL),
    ("duplicate_record_states", raw.duplicate_record_states, raw.DUPLICATE_RECORD_STATES_SQL),
    ("head_office_feed_overlap", raw.head_office_feed_overlap, raw.HEAD_OFFICE_FEED_OVERLAP_SQL),
    ("cep_city_conflicts", raw.cep_city_conflicts, raw.CEP_CITY_CONFLICTS_SQL),
    ("invalid_dates", raw.invalid_dates, raw.INVALID_DATES_SQL),
    ("branches_per_institution", raw.branches_per_institution, raw.BRANCHES_PER_INSTITUTION_SQL),
    ("branch_network_by_state", raw.branch_network_by_state, raw.BRANCH_NETWORK_BY_STATE_SQL),
    ("branch_openings_by_year", raw.branch_openings_by_year, raw.BRANCH_OPENINGS_BY_YEAR_SQL),
    ("statement_quarterly_totals", statements.statement_quarterly_totals, statements.STATEMENT_QUARTERLY_TOTALS_SQL),
    ("net_income_top10", statements.net_income_top10, statements.NET_INCOME_TOP10_SQL),
    ("net_income_yoy", statements.net_income_yoy, statements.NET_INCOME_YOY_SQL),
    ("statement_duplicates", statements.statement_duplicates, statements.STATEMENT_DUPLICATES_SQL),
    ("conglomerate_totals", statements.conglomerate_totals, statements.CONGLOMERATE_TOTALS_SQL),
    ("dim_conglomerate", statements.dim_conglomerate, statements.DIM_CONGLOMERATE_SQL),
    ("reconcile_sources", company.reconcile_sources, company.RECONCILE_SOURCES_SQL),
    ("registry_root_conflicts", company.registry_root_conflicts, company.REGISTRY_ROOT_CONFLICTS_SQL),
    ("oldest_registry_rows", company.oldest_registry_rows, company.OLDEST_REGISTRY_ROWS_SQL),
    ("registry_cnpj_mismatch", company.registry_cnpj_mismatch, company.REGISTRY_CNPJ_MISMATCH_SQL),
    ("branch_check_digit_errors", raw.branch_check_digit_errors, raw.BRANCH_CHECK_DIGIT_ERRORS_SQL),
    ("statement_institutions", statements.statement_institutions, statements.STATEMENT_INSTITUTIONS_SQL),
    ("feed_volume_daily", ingest.feed_volume_daily, ingest.FEED_VOLUME_DAILY_SQL),
    ("missing_report_periods", reports.missing_report_periods, reports.MISSING_REPORT_PERIODS_SQL),
    ("house_number_rule_counts", address.house_number_rule_counts, address.HOUSE_NUMBER_RULE_COUNTS_SQL),
    ("house_number_fill_rate", address.house_number_fill_rate, address.HOUSE_NUMBER_FILL_RATE_SQL),
    ("address_clean", address.address_clean, address.ADDRESS_CLEAN_SQL),
    ("postal_code_violations", address.postal_code_violations, address.POSTAL_CODE_VIOLATIONS_SQL),
    ("dim_address_first_load", address.dim_address_first_load, address.DIM_ADDRESS_FIRST_LOAD_SQL),
    ("current_head_offices", address.current_head_offices, address.CURRENT_HEAD_OFFICES_SQL),
    ("address_as_of", address.address_as_of, address.ADDRESS_AS_OF_SQL),
    ("address_change_counts", address.address_change_counts, address.ADDRESS_CHANGE_COUNTS_SQL),
    ("dim_company", company.dim_company, company.DIM_COMPANY_SQL),
    ("registry_status_counts", company.registry_status_counts, company.REGISTRY_STATUS_COUNTS_SQL),
    ("registry_daily_changes", company.registry_daily_changes, company.REGISTRY_DAILY_CHANGES_SQL),
    ("entity_lifecycle", company.entity_lifecycle, company.ENTITY_LIFECYCLE_SQL),
    ("hash_change_detect", company.hash_change_detect, company.HASH_CHANGE_DETECT_SQL),
    ("institution_directory", warehouse.institution_directory, warehouse.INSTITUTION_DIRECTORY_SQL),
    ("dim_address_with_branches", address.dim_address_with_branches, address.DIM_ADDRESS_WITH_BRANCHES_SQL),
    ("address_surrogate_keys", address.address_surrogate_keys, address.ADDRESS_SURROGATE_KEYS_SQL),
    ("bronze_landing", jobs.bronze_landing, ingest.BRONZE_LANDING_SQL),
    ("statement_consistency_check", statements.statement_consistency_check, statements.STATEMENT_CONSISTENCY_CHECK_SQL),
    ("dim_address_incremental", warehouse.dim_address_incremental, warehouse.DIM_ADDRESS_INCREMENTAL_SQL),
    ("branch_address_stream", branch_stream.branch_address_stream, address.BRANCH_ADDRESS_STREAM_SQL),
    ("ingest_bancos", ingest.ingest_bancos, ingest.INGEST_BANCOS_SQL),
    ("ingest_cooperativas_credito", ingest.ingest_cooperativas_credito, ingest.INGEST_COOPERATIVAS_CREDITO_SQL),
    ("ingest_sociedades", ingest.ingest_sociedades, ingest.INGEST_SOCIEDADES_SQL),
    ("ingest_administradoras_consorcio", ingest.ingest_administradoras_consorcio, ingest.INGEST_ADMINISTRADORAS_CONSORCIO_SQL),
    ("ingest_agencias", ingest.ingest_agencias, ingest.INGEST_AGENCIAS_SQL),
    ("ingest_info_cadastral", ingest.ingest_info_cadastral, ingest.INGEST_INFO_CADASTRAL_SQL),
    ("registry_backfill", ingest.registry_backfill, ingest.REGISTRY_BACKFILL_SQL),
    ("bancos_stream_ingest", feed_stream.bancos_stream_ingest, ingest.BANCOS_STREAM_INGEST_SQL),
    ("fact_key_coverage", warehouse.fact_key_coverage, warehouse.FACT_KEY_COVERAGE_SQL),
    ("dim_address_branch_incremental", warehouse.dim_address_branch_incremental,
     warehouse.DIM_ADDRESS_BRANCH_INCREMENTAL_SQL),
    ("institution_change_log", audits.institution_change_log, audits.INSTITUTION_CHANGE_LOG_SQL),
    ("warehouse_full_load", refresh.warehouse_full_load, refresh.WAREHOUSE_FULL_LOAD_SQL),
    ("feed_schema_drift", audits.feed_schema_drift, audits.FEED_SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder_name, name, query, sql):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    only_spark, only_sql = compare(query(spark, folder), duck(folder), sql)
    assert not only_spark and not only_sql, (name, list(only_spark.items())[:3], list(only_sql.items())[:3])
