"""Statistics reports against their DuckDB statements, on the mid-size and odd tables."""

from __future__ import annotations

import os

import pytest
from hsledger.plans import deliveries, master_history, master_reports, reconciliation, trade_indexes
from hsledger.plans import dimensions as dim
from hsledger.plans import record_audits as audits
from hsledger.plans import trade_stats as stats
from hsledger.sources.tables import read_table

from .conftest import assert_same_rows, duck_rows

CASES = [
    (stats.export_value_by_region_month, stats.EXPORT_VALUE_BY_REGION_MONTH_SQL),
    (stats.export_value_by_chapter_year, stats.EXPORT_VALUE_BY_CHAPTER_YEAR_SQL),
    (stats.top_countries_per_commodity, stats.TOP_COUNTRIES_PER_COMMODITY_SQL),
    (stats.top_commodities_per_office, stats.TOP_COMMODITIES_PER_OFFICE_SQL),
    (stats.unit_value_per_code, stats.UNIT_VALUE_PER_CODE_SQL),
    (stats.unit_value_outliers, stats.UNIT_VALUE_OUTLIERS_SQL),
    (stats.yoy_export_growth_by_chapter, stats.YOY_EXPORT_GROWTH_BY_CHAPTER_SQL),
    (stats.month_over_month_change_by_country, stats.MONTH_OVER_MONTH_CHANGE_BY_COUNTRY_SQL),
    (stats.country_share_of_commodity, stats.COUNTRY_SHARE_OF_COMMODITY_SQL),
    (stats.export_concentration_by_commodity, stats.EXPORT_CONCENTRATION_BY_COMMODITY_SQL),
    (stats.unmatched_trade_codes, stats.UNMATCHED_TRADE_CODES_SQL),
    (stats.unknown_trade_countries, stats.UNKNOWN_TRADE_COUNTRIES_SQL),
    (stats.unpaired_measures_report, stats.UNPAIRED_MEASURES_REPORT_SQL),
    (audits.restated_periods, audits.RESTATED_PERIODS_SQL),
    (audits.value_text_anomalies, audits.VALUE_TEXT_ANOMALIES_SQL),
    (audits.late_fetch_report, audits.LATE_FETCH_REPORT_SQL),
    (audits.catalog_coverage_report, audits.CATALOG_COVERAGE_REPORT_SQL),
    (audits.duplicate_record_report, audits.DUPLICATE_RECORD_REPORT_SQL),
    (audits.period_time_codes, audits.PERIOD_TIME_CODES_SQL),
    (audits.split_composite_labels, audits.SPLIT_COMPOSITE_LABELS_SQL),
    (audits.measure_split, audits.MEASURE_SPLIT_SQL),
    (audits.pair_amount_quantity, audits.PAIR_AMOUNT_QUANTITY_SQL),
    (audits.trade_code_length_filter, audits.TRADE_CODE_LENGTH_FILTER_SQL),
    (audits.enrich_with_master, audits.ENRICH_WITH_MASTER_SQL),
    (audits.enrich_with_region, audits.ENRICH_WITH_REGION_SQL),
    (audits.select_period_records, audits.SELECT_PERIOD_RECORDS_SQL),
    (audits.trade_report_from_records, audits.TRADE_REPORT_FROM_RECORDS_SQL),
    (audits.latest_fetch_upsert, audits.LATEST_FETCH_UPSERT_SQL),
    (deliveries.export_total_vintages, deliveries.EXPORT_TOTAL_VINTAGES_SQL),
    (deliveries.merge_record_deliveries, deliveries.DELIVERY_REPORT_SQL),
    (trade_indexes.export_price_index, trade_indexes.EXPORT_PRICE_INDEX_SQL),
    (trade_indexes.trade_value_by_section_year, trade_indexes.TRADE_VALUE_BY_SECTION_YEAR_SQL),
    (trade_indexes.export_growth_margins, trade_indexes.EXPORT_GROWTH_MARGINS_SQL),
    (master_history.hs_master_history, master_history.HS_MASTER_HISTORY_SQL),
    (master_history.complete_trade_master, master_history.COMPLETE_TRADE_MASTER_SQL),
    (reconciliation.trade_drop_reasons, reconciliation.TRADE_DROP_REASONS_SQL),
    (master_reports.check_log_trend, master_reports.CHECK_LOG_TREND_SQL),
    (dim.country_region_conflicts, dim.COUNTRY_REGION_CONFLICTS_SQL),
    (dim.chapter_key_normalize, dim.CHAPTER_KEY_NORMALIZE_SQL),
    (dim.chapter_table_conflicts, dim.CHAPTER_TABLE_CONFLICTS_SQL),
    (dim.catalog_year_anomalies, dim.CATALOG_YEAR_ANOMALIES_SQL),
    (dim.month_code_table, dim.MONTH_CODE_TABLE_SQL),
    (dim.select_catalog_datasets, dim.SELECT_CATALOG_DATASETS_SQL),
]


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, mid_dir, odd_dir, which, query, sql):
    tables_dir = mid_dir if which == "mid" else odd_dir
    result = query(spark, tables_dir)
    expected = duck_rows(sql, tables_dir)
    assert_same_rows(result, expected)


def _files(table_dir):
    return {os.path.join(at, f) for at, _, names in os.walk(table_dir) for f in names}
