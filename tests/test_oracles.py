"""Every query that SQL can state, compared with its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from lotlens.plans import batches, cleaning, extracts, history, intake, market_analysis, reports, streams, subsets
from table_comparison import compare_with_sql, data_dir

PAIRS = {
    "read_listings": (cleaning.raw_listings, cleaning.READ_LISTINGS_SQL),
    "drop_incomplete": (cleaning.drop_incomplete, cleaning.DROP_INCOMPLETE_SQL),
    "drop_blank_names": (cleaning.drop_blank_names, cleaning.DROP_BLANK_NAMES_SQL),
    "keep_positive_price": (cleaning.keep_positive_price, cleaning.KEEP_POSITIVE_PRICE_SQL),
    "keep_year_range": (cleaning.keep_year_range, cleaning.KEEP_YEAR_RANGE_SQL),
    "clean_listings": (cleaning.cleaned_listings, cleaning.CLEAN_LISTINGS_SQL),
    "null_counts": (cleaning.null_counts, cleaning.NULL_COUNTS_SQL),
    "incomplete_rows": (cleaning.incomplete_rows, cleaning.INCOMPLETE_ROWS_SQL),
    "cleaning_funnel": (cleaning.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL),
    "iqr_fences": (cleaning.iqr_fences, cleaning.IQR_FENCES_SQL),
    "outlier_summary": (cleaning.outlier_summary, cleaning.OUTLIER_SUMMARY_SQL),
    "price_outliers": (cleaning.price_outliers, cleaning.PRICE_OUTLIERS_SQL),
    "listing_quality_profile": (cleaning.listing_quality_profile, cleaning.LISTING_QUALITY_PROFILE_SQL),
    "model_input": (reports.model_input, reports.MODEL_INPUT_SQL),
    "model_price_stats": (reports.model_price_stats, reports.MODEL_PRICE_STATS_SQL),
    "model_years": (reports.model_years, reports.MODEL_YEARS_SQL),
    "model_report": (reports.model_report, reports.MODEL_REPORT_SQL),
    "make_catalog": (reports.make_catalog, reports.MAKE_CATALOG_SQL),
    "preview": (reports.preview, reports.PREVIEW_SQL),
    "market_input": (reports.market_input, reports.MARKET_INPUT_SQL),
    "price_band": (reports.price_band, reports.PRICE_BAND_SQL),
    "ascii_words": (reports.ascii_words_of_listings, reports.ASCII_WORDS_SQL),
    "content_words": (reports.content_words_of_listings, reports.CONTENT_WORDS_SQL),
    "band_stats": (reports.band_stats, reports.BAND_STATS_SQL),
    "band_model_counts": (reports.band_model_counts, reports.BAND_MODEL_COUNTS_SQL),
    "group_descriptions": (reports.group_descriptions, reports.GROUP_DESCRIPTIONS_SQL),
    "word_counts": (reports.word_counts, reports.WORD_COUNTS_SQL),
    "top_words": (reports.top_words, reports.TOP_WORDS_SQL),
    "corpus_word_counts": (reports.corpus_word_counts, reports.CORPUS_WORD_COUNTS_SQL),
    "market_report": (reports.market_report, reports.MARKET_REPORT_SQL),
    "market_report_all_words": (reports.market_report_all_words, reports.MARKET_REPORT_ALL_WORDS_SQL),
    "market_report_strict": (reports.market_report_strict, reports.MARKET_REPORT_STRICT_SQL),
    "market_report_space_split": (reports.market_report_space_split, reports.MARKET_REPORT_SPACE_SPLIT_SQL),
    "read_lines": (extracts.read_lines, extracts.READ_LINES_SQL),
    "split_fields": (extracts.split_fields, extracts.SPLIT_FIELDS_SQL),
    "valid_model_records": (extracts.valid_model_records, extracts.VALID_MODEL_RECORDS_SQL),
    "valid_market_records": (extracts.valid_market_records, extracts.VALID_MARKET_RECORDS_SQL),
    "market_line_rejects": (extracts.market_line_rejects, extracts.MARKET_LINE_REJECTS_SQL),
    "model_line_rejects": (extracts.model_line_rejects, extracts.MODEL_LINE_REJECTS_SQL),
    "delivery_quality_profile": (cleaning.delivery_quality_profile, cleaning.DELIVERY_QUALITY_PROFILE_SQL),
    "model_report_from_lines": (extracts.model_report_from_lines, extracts.MODEL_REPORT_FROM_LINES_SQL),
    "market_report_from_lines": (extracts.market_report_from_lines, extracts.MARKET_REPORT_FROM_LINES_SQL),
    "market_report_strict_lines": (extracts.market_report_strict_lines, extracts.MARKET_REPORT_STRICT_LINES_SQL),
    "write_csv_roundtrip": (batches.write_csv_roundtrip, batches.WRITE_CSV_ROUNDTRIP_SQL),
    "prepare_extracts": (batches.prepare_extracts, batches.PREPARE_EXTRACTS_SQL),
    "benchmark_subsets": (subsets.benchmark_subsets, subsets.BENCHMARK_SUBSETS_SQL),
    "union_batches": (batches.union_batches, batches.UNION_BATCHES_SQL),
    "clean_listing_batches": (batches.clean_listing_batches, batches.CLEAN_LISTING_BATCHES_SQL),
    "append_batch_model_report": (batches.append_batch_model_report, batches.APPEND_BATCH_MODEL_REPORT_SQL),
    "stream_model_report": (streams.stream_model_report, streams.STREAM_MODEL_REPORT_SQL),
    "stream_quality_profile": (streams.stream_quality_profile, streams.STREAM_QUALITY_PROFILE_SQL),
    "current_listings": (history.current_listings, history.CURRENT_LISTINGS_SQL),
    "price_changes": (history.price_changes, history.PRICE_CHANGES_SQL),
    "delivery_intake": (intake.delivery_intake, intake.DELIVERY_INTAKE_SQL),
    "stock_over_time": (market_analysis.stock_over_time, market_analysis.STOCK_OVER_TIME_SQL),
    "time_to_sale": (market_analysis.time_to_sale, market_analysis.TIME_TO_SALE_SQL),
    "dealer_report": (market_analysis.dealer_report, market_analysis.DEALER_REPORT_SQL),
    "stream_market_report": (streams.stream_market_report, streams.STREAM_MARKET_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_duckdb_sql(spark, name):
    fn, sql = PAIRS[name]
    folder = data_dir("sf0.01")
    compare_with_sql(fn(spark, folder), folder, sql)


ODD = ["clean_listings", "cleaning_funnel", "null_counts", "model_report", "market_report",
       "market_report_all_words", "market_report_space_split", "iqr_fences", "split_fields",
       "market_line_rejects", "market_report_strict_lines", "listing_quality_profile",
       "delivery_intake", "stock_over_time", "time_to_sale", "dealer_report",
       "current_listings", "price_changes", "stream_quality_profile"]


@pytest.mark.parametrize("name", ODD)
def test_query_matches_duckdb_sql_on_odd_tables(spark, name):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    fn, sql = PAIRS[name]
    compare_with_sql(fn(spark, folder), folder, sql)
