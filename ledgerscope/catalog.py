"""Names of the ready-made jobs and of the SQL queries that state their results.

``JOBS`` maps a job name to its function of (spark, base_dir); ``REFERENCE_SQL`` maps a job name to a
DuckDB query over the same tables (registered as views under their names) that returns the same rows.
The command line (``python -m ledgerscope``) and the tests use these tables.
"""

from __future__ import annotations

from ledgerscope.plans import (anomalies, customers, drivers, engagement, forecasting, health, kpis, marketing,
                               performance, profiling, quality, retention, seasons, trends, transactions, upload_series, uploads)
from ledgerscope.streaming import chat_counts, transaction_upserts, upload_ingest

JOBS = {
    "top_performers": performance.top_performers,
    "role_top10": performance.role_top10,
    "concentration_shares": performance.concentration_shares,
    "category_shares": performance.category_shares,
    "category_boxplots": performance.category_boxplots,
    "category_vs_benchmark": performance.category_vs_benchmark,
    "region_contribution": performance.region_contribution,
    "pareto_top8": performance.pareto_top8,
    "product_pareto_top10": performance.product_pareto_top10,
    "dominant_categories": performance.dominant_categories,
    "custom_chart_query": performance.custom_chart_query,
    "rfm_scores": customers.rfm_scores,
    "customer_labels": customers.customer_labels,
    "customer_segments": customers.customer_segments,
    "customer_pareto": customers.customer_pareto,
    "customer_cumulative_curve": customers.customer_cumulative_curve,
    "top_customers": customers.top_customers,
    "customer_value_histograms": customers.customer_value_histograms,
    "segment_by_account_profile": customers.segment_by_account_profile,
    "column_profile": profiling.column_profile,
    "numeric_column_stats": profiling.numeric_column_stats,
    "semantic_column_types": profiling.semantic_column_types,
    "detect_primary_keys": profiling.detect_primary_keys,
    "categorical_top_values": profiling.categorical_top_values,
    "audit_completeness": profiling.audit_completeness,
    "approx_column_profile": profiling.approx_column_profile,
    "approx_revenue_quantiles": profiling.approx_revenue_quantiles,
    "column_roles": profiling.column_roles,
    "quality_scorecard": quality.quality_scorecard,
    "quality_issues": quality.quality_issues,
    "per_column_quality": quality.per_column_quality,
    "duplicate_rows": quality.duplicate_rows,
    "casing_consistency": quality.casing_consistency,
    "negative_value_check": quality.negative_value_check,
    "timeliness_check": quality.timeliness_check,
    "zscore_outliers": anomalies.zscore_outliers,
    "iqr_outliers": anomalies.iqr_outliers,
    "mad_outliers": anomalies.mad_outliers,
    "rolling_outlier_vote": anomalies.rolling_outlier_vote,
    "anomaly_rate": anomalies.anomaly_rate,
    "early_period_outliers": anomalies.early_period_outliers,
    "isolation_forest_outliers": anomalies.isolation_forest_outliers,
    "consensus_anomalies": anomalies.consensus_anomalies,
    "anomaly_scan_report": anomalies.anomaly_scan_report,
    "daily_revenue_filled": trends.daily_revenue_filled,
    "revenue_trend_series": trends.revenue_trend_series,
    "resampled_metric_means": trends.resampled_metric_means,
    "trend_regression": trends.trend_regression,
    "pearson_matrix": trends.pearson_matrix,
    "spearman_matrix": trends.spearman_matrix,
    "kendall_tau": trends.kendall_tau,
    "correlation_interpretation": trends.correlation_interpretation,
    "distribution_summary": trends.distribution_summary,
    "value_histograms": trends.value_histograms,
    "feature_importance": trends.feature_importance,
    "period_totals": drivers.period_totals,
    "driver_contributions": drivers.driver_contributions,
    "change_waterfall": drivers.change_waterfall,
    "half_over_half_growth": drivers.half_over_half_growth,
    "correlation_drivers": drivers.correlation_drivers,
    "measure_variation_profile": drivers.measure_variation_profile,
    "forecast_stability": health.forecast_stability,
    "health_score": health.health_score,
    "health_timeline": health.health_timeline,
    "executive_facts": health.executive_facts,
    "executive_overview": health.executive_overview,
    "sales_kpis": kpis.sales_kpis,
    "compact_amount_labels": kpis.compact_amount_labels,
    "kpi_catalogue_values": kpis.kpi_catalogue_values,
    "lag_feature_matrix": forecasting.lag_feature_matrix,
    "series_frequency": forecasting.series_frequency,
    "forecastable_columns": forecasting.forecastable_columns,
    "linear_forecast_validation": forecasting.linear_forecast_validation,
    "linear_forecast_points": forecasting.linear_forecast_points,
    "linear_forecast_summary": forecasting.linear_forecast_summary,
    "holt_forecast": forecasting.holt_forecast,
    "tree_model_forecasts": forecasting.tree_model_forecasts,
    "forecast_model_selection": forecasting.forecast_model_selection,
    "many_series_forecast": forecasting.many_series_forecast,
    "scenario_projection": forecasting.scenario_projection,
    "chat_intent_tags": engagement.chat_intent_tags,
    "chat_intent_counts": engagement.chat_intent_counts,
    "dedupe_chat_submissions": engagement.dedupe_chat_submissions,
    "user_activity_summary": engagement.user_activity_summary,
    "dataset_engagement": engagement.dataset_engagement,
    "marketing_kpis": marketing.marketing_kpis,
    "cohort_retention": retention.cohort_retention,
    "revenue_restatement": retention.revenue_restatement,
    "product_affinity": retention.product_affinity,
    "spend_response_points": marketing.spend_response_points,
    "channel_revenue_attribution": marketing.channel_revenue_attribution,
    "channel_roi": marketing.channel_roi,
    "sequence_trend": marketing.sequence_trend,
    "sniff_upload_delimiter": uploads.sniff_upload_delimiter,
    "audit_malformed_lines": uploads.audit_malformed_lines,
    "read_json_uploads": uploads.read_json_uploads,
    "cleanse_numeric_strings": uploads.cleanse_numeric_strings,
    "promote_column_types": uploads.promote_column_types,
    "upload_column_catalog": uploads.upload_column_catalog,
    "ingest_uploaded_files": uploads.ingest_uploaded_files,
    "preview_rows": uploads.preview_rows,
    "upload_quality_summary": uploads.upload_quality_summary,
    "dataset_catalog_upsert": uploads.dataset_catalog_upsert,
    "normalize_business_labels": uploads.normalize_business_labels,
    "classify_dataset_domains": uploads.classify_dataset_domains,
    "detect_currency": uploads.detect_currency,
    "upload_profile_report": uploads.upload_profile_report,
    "upload_forecasts": upload_series.upload_forecasts,
    "seasonal_patterns": seasons.seasonal_patterns,
    "correlation_waterfall": drivers.correlation_waterfall,
    "upload_chart_series": upload_series.upload_chart_series,
    "upload_kpi_boards": kpis.upload_kpi_boards,
    "merge_transaction_versions": transactions.merge_transaction_versions,
    "export_dataset_csv": transactions.export_dataset_csv,
    "stream_chat_intent_counts": chat_counts.stream_chat_intent_counts,
    "stream_transaction_upserts": transaction_upserts.stream_transaction_upserts,
    "stream_ingest_uploads": upload_ingest.stream_ingest_uploads,
}

REFERENCE_SQL = {
    "top_performers": performance.TOP_PERFORMERS_SQL,
    "role_top10": performance.ROLE_TOP10_SQL,
    "concentration_shares": performance.CONCENTRATION_SHARES_SQL,
    "category_shares": performance.CATEGORY_SHARES_SQL,
    "category_boxplots": performance.CATEGORY_BOXPLOTS_SQL,
    "category_vs_benchmark": performance.CATEGORY_VS_BENCHMARK_SQL,
    "region_contribution": performance.REGION_CONTRIBUTION_SQL,
    "pareto_top8": performance.PARETO_TOP8_SQL,
    "product_pareto_top10": performance.PRODUCT_PARETO_TOP10_SQL,
    "dominant_categories": performance.DOMINANT_CATEGORIES_SQL,
    "rfm_scores": customers.RFM_SCORES_SQL,
    "customer_labels": customers.CUSTOMER_LABELS_SQL,
    "customer_segments": customers.CUSTOMER_SEGMENTS_SQL,
    "customer_pareto": customers.CUSTOMER_PARETO_SQL,
    "customer_cumulative_curve": customers.CUSTOMER_CUMULATIVE_CURVE_SQL,
    "top_customers": customers.TOP_CUSTOMERS_SQL,
    "segment_by_account_profile": customers.SEGMENT_BY_ACCOUNT_PROFILE_SQL,
    "column_profile": profiling.COLUMN_PROFILE_SQL,
    "numeric_column_stats": profiling.NUMERIC_COLUMN_STATS_SQL,
    "categorical_top_values": profiling.CATEGORICAL_TOP_VALUES_SQL,
    "audit_completeness": profiling.AUDIT_COMPLETENESS_SQL,
    "per_column_quality": quality.PER_COLUMN_QUALITY_SQL,
    "duplicate_rows": quality.DUPLICATE_ROWS_SQL,
    "negative_value_check": quality.NEGATIVE_VALUE_CHECK_SQL,
    "timeliness_check": quality.TIMELINESS_CHECK_SQL,
    "zscore_outliers": anomalies.ZSCORE_OUTLIERS_SQL,
    "iqr_outliers": anomalies.IQR_OUTLIERS_SQL,
    "mad_outliers": anomalies.MAD_OUTLIERS_SQL,
    "rolling_outlier_vote": anomalies.ROLLING_OUTLIER_VOTE_SQL,
    "anomaly_rate": anomalies.ANOMALY_RATE_SQL,
    "early_period_outliers": anomalies.EARLY_PERIOD_OUTLIERS_SQL,
    "daily_revenue_filled": trends.DAILY_REVENUE_FILLED_SQL,
    "revenue_trend_series": trends.REVENUE_TREND_SERIES_SQL,
    "resampled_metric_means": trends.RESAMPLED_METRIC_MEANS_SQL,
    "pearson_matrix": trends.PEARSON_MATRIX_SQL,
    "spearman_matrix": trends.SPEARMAN_MATRIX_SQL,
    "distribution_summary": trends.DISTRIBUTION_SUMMARY_SQL,
    "value_histograms": trends.VALUE_HISTOGRAMS_SQL,
    "period_totals": drivers.PERIOD_TOTALS_SQL,
    "half_over_half_growth": drivers.HALF_OVER_HALF_GROWTH_SQL,
    "measure_variation_profile": drivers.MEASURE_VARIATION_PROFILE_SQL,
    "forecast_stability": health.FORECAST_STABILITY_SQL,
    "lag_feature_matrix": forecasting.LAG_FEATURE_MATRIX_SQL,
    "series_frequency": forecasting.SERIES_FREQUENCY_SQL,
    "forecastable_columns": forecasting.FORECASTABLE_COLUMNS_SQL,
    "linear_forecast_validation": forecasting.LINEAR_FORECAST_VALIDATION_SQL,
    "linear_forecast_points": forecasting.LINEAR_FORECAST_POINTS_SQL,
    "scenario_projection": forecasting.SCENARIO_PROJECTION_SQL,
    "dedupe_chat_submissions": engagement.DEDUPE_CHAT_SUBMISSIONS_SQL,
    "user_activity_summary": engagement.USER_ACTIVITY_SUMMARY_SQL,
    "marketing_kpis": marketing.MARKETING_KPIS_SQL,
    "cohort_retention": retention.COHORT_RETENTION_SQL,
    "revenue_restatement": retention.REVENUE_RESTATEMENT_SQL,
    "product_affinity": retention.PRODUCT_AFFINITY_SQL,
    "spend_response_points": marketing.SPEND_RESPONSE_POINTS_SQL,
    "channel_revenue_attribution": marketing.CHANNEL_REVENUE_ATTRIBUTION_SQL,
    "channel_roi": marketing.CHANNEL_ROI_SQL,
    "sequence_trend": marketing.SEQUENCE_TREND_SQL,
    "casing_consistency": quality.CASING_CONSISTENCY_SQL,
    "quality_scorecard": quality.QUALITY_SCORECARD_SQL,
    "customer_value_histograms": customers.CUSTOMER_VALUE_HISTOGRAMS_SQL,
    "correlation_drivers": drivers.CORRELATION_DRIVERS_SQL,
    "driver_contributions": drivers.DRIVER_CONTRIBUTIONS_SQL,
    "change_waterfall": drivers.CHANGE_WATERFALL_SQL,
    "correlation_interpretation": trends.CORRELATION_INTERPRETATION_SQL,
    "sales_kpis": kpis.SALES_KPIS_SQL,
    "chat_intent_tags": engagement.CHAT_INTENT_TAGS_SQL,
    "chat_intent_counts": engagement.CHAT_INTENT_COUNTS_SQL,
    "dataset_engagement": engagement.DATASET_ENGAGEMENT_SQL,
    "linear_forecast_summary": forecasting.LINEAR_FORECAST_SUMMARY_SQL,
    "merge_transaction_versions": transactions.MERGE_TRANSACTION_VERSIONS_SQL,
    "stream_transaction_upserts": transaction_upserts.STREAM_TRANSACTION_UPSERTS_SQL,
    "stream_chat_intent_counts": chat_counts.STREAM_CHAT_INTENT_COUNTS_SQL,
    "detect_primary_keys": profiling.DETECT_PRIMARY_KEYS_SQL,
    "custom_chart_query": performance.CUSTOM_CHART_QUERY_SQL,
    "sniff_upload_delimiter": uploads.SNIFF_UPLOAD_DELIMITER_SQL,
    "audit_malformed_lines": uploads.AUDIT_MALFORMED_LINES_SQL,
    "read_json_uploads": uploads.READ_JSON_UPLOADS_SQL,
    "promote_column_types": uploads.PROMOTE_COLUMN_TYPES_SQL,
    "cleanse_numeric_strings": uploads.CLEANSE_NUMERIC_STRINGS_SQL,
    "ingest_uploaded_files": uploads.INGEST_UPLOADED_FILES_SQL,
    "upload_column_catalog": uploads.UPLOAD_COLUMN_CATALOG_SQL,
    "preview_rows": uploads.PREVIEW_ROWS_SQL,
    "upload_quality_summary": uploads.UPLOAD_QUALITY_SUMMARY_SQL,
    "dataset_catalog_upsert": uploads.DATASET_CATALOG_UPSERT_SQL,
    "stream_ingest_uploads": upload_ingest.STREAM_INGEST_UPLOADS_SQL,
    "semantic_column_types": profiling.SEMANTIC_COLUMN_TYPES_SQL,
    "quality_issues": quality.QUALITY_ISSUES_SQL,
    "health_score": health.HEALTH_SCORE_SQL,
    "health_timeline": health.HEALTH_TIMELINE_SQL,
    "executive_facts": health.EXECUTIVE_FACTS_SQL,
    "compact_amount_labels": kpis.COMPACT_AMOUNT_LABELS_SQL,
    "seasonal_patterns": seasons.SEASONAL_PATTERNS_SQL,
    "correlation_waterfall": drivers.CORRELATION_WATERFALL_SQL,
    "upload_chart_series": upload_series.UPLOAD_CHART_SERIES_SQL,
    "export_dataset_csv": transactions.EXPORT_DATASET_CSV_SQL,
}
