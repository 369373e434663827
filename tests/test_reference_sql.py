"""Jobs compared row by row with their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tickwise.plans import evaluation, features, ingest, quality, requests, scoring, sql_tables, training
from tickwise.plans import reference_sql as R

CASES = {
    "cast_price_fields": (ingest.cast_price_fields, R.CAST_PRICE_FIELDS_SQL),
    "parse_volume_text": (ingest.volume_text_values, R.PARSE_VOLUME_TEXT_SQL),
    "price_table": (ingest.build_price_table, R.PRICE_TABLE_SQL),
    "narrow_price_table": (ingest.ingest_reference_types, R.NARROW_PRICE_TABLE_SQL),
    "rolling_price_list": (features.rolling_price_list, R.ROLLING_PRICE_LIST_SQL),
    "score_latest_features": (scoring.score_latest_features, R.SCORE_LATEST_FEATURES_SQL),
    "load_price_sql_table": (sql_tables.load_price_sql_table, R.SQL_TABLE_ROWS_SQL),
    "symbol_history_coverage": (quality.symbol_history_coverage, R.SYMBOL_HISTORY_COVERAGE_SQL),
    "price_corrections": (quality.price_corrections, R.PRICE_CORRECTIONS_SQL),
    "merge_price_deliveries": (quality.merge_price_deliveries, R.MERGED_PRICE_TABLE_SQL),
    "assemble_features": (training.assemble_features, R.ASSEMBLED_FEATURES_SQL),
    "rolling_median_approx": (features.rolling_median_approx, R.ROLLING_MEDIAN_APPROX_SQL),
    "registry_model_ranking": (evaluation.registry_model_ranking, R.REGISTRY_MODEL_RANKING_SQL),
    "table_shape": (ingest.table_shape, R.TABLE_SHAPE_SQL),
    "preview_rows": (ingest.preview_rows, R.PREVIEW_ROWS_SQL),
    "source_file_counts": (ingest.source_file_counts, R.SOURCE_FILE_COUNTS_SQL),
    "symbol_from_path": (ingest.source_file_symbols, R.SYMBOL_FROM_PATH_SQL),
    "scan_symbol_metadata": (ingest.scan_symbol_metadata, R.SCAN_SYMBOL_METADATA_SQL),
    "feature_table": (features.features_frame, R.FEATURE_TABLE_SQL),
    "feature_table_sql": (features.feature_table_sql, R.FEATURE_TABLE_SQL),
    "features_for_dates": (features.features_for_dates, R.FEATURES_FOR_2020_SQL),
    "volume_moving_avg_rows": (features.volume_moving_avg_rows, R.VOLUME_MOVING_AVG_ROWS_SQL),
    "latest_symbol_features": (features.latest_symbol_features, R.LATEST_SYMBOL_FEATURES_SQL),
    "drop_incomplete_rows": (training.drop_incomplete_rows, R.COMPLETE_FEATURE_ROWS_SQL),
    "validate_price_rows": (quality.validate_price_rows, R.VALIDATE_PRICE_ROWS_SQL),
    "duplicate_price_keys": (quality.duplicate_price_keys, R.DUPLICATE_PRICE_KEYS_SQL),
    "symbols_without_names": (quality.symbols_without_names, R.SYMBOLS_WITHOUT_NAMES_SQL),
    "duplicate_metadata_symbols": (quality.duplicate_metadata_symbols, R.DUPLICATE_METADATA_SYMBOLS_SQL),
    "symbols_in_both_folders": (quality.symbols_in_both_folders, R.SYMBOLS_IN_BOTH_FOLDERS_SQL),
    "select_serving_model": (requests.select_serving_model, R.SELECT_SERVING_MODEL_SQL),
    "score_features_table": (scoring.score_features_table, R.SCORE_FEATURES_TABLE_SQL),
    "regression_metrics": (scoring.registry_model_metrics, R.REGISTRY_MODEL_METRICS_SQL),
}


# Jobs over the merged price table: when a key's latest delivery holds rows
# with different values, any one of them may win, so those are compared on
# tables without such ties (test_deliveries checks the tie rule itself).
TIE_DEPENDENT = {"volume_moving_avg_rows", "latest_symbol_features", "score_latest_features", "load_price_sql_table", "price_corrections",
                 "merge_price_deliveries"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    if scale == "odd" and name in TIE_DEPENDENT:
        pytest.skip("latest-delivery ties may resolve to any of the tied rows")
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
