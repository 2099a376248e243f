"""Registry of the library's jobs, grouped by domain."""

from creditloom.plans import warehouse
from creditloom.plans.accounts import jobs as accounts
from creditloom.plans.addresses import jobs as addresses
from creditloom.plans.documents import bureau, statements
from creditloom.plans.geo import extracts, income, reviews, risk, stores, studies
from creditloom.plans.loyalty import jobs as loyalty
from creditloom.plans.mandates import jobs as mandates
from creditloom.plans.monitoring import jobs as monitoring
from creditloom.plans.payments import jobs as payments
from creditloom.plans.retail import jobs as retail
from creditloom.plans.scorecards import blends, predictors, samples, saved_models
from creditloom.streaming import documents, drift, upserts

JOB_GROUPS = {
    "Location risk": (
        extracts.geo_base_extract,
        extracts.delinquency_panel_extract,
        extracts.cell_summary,
        risk.cell_default_scores,
        risk.cell_payment_trend_scores,
        risk.cell_risk_publish,
        risk.case_geo_score_backfill,
        risk.case_combined_score_export,
        studies.knn_weighted_scores,
        studies.knn_risk_tuning,
        studies.knn_window_backtest,
        studies.cell_score_uplift_study,
        studies.point_and_cell_gini,
        studies.location_scorecard_refit,
        reviews.segment_location_backtest,
        reviews.monitor_location_scores,
        reviews.location_score_monitoring,
    ),
    "Location income": (
        income.cell_income_publish,
        income.case_income_scores,
        income.approx_case_income,
        income.income_prediction_errors,
        income.income_verification_check,
        income.knn_income_tuning,
    ),
    "Stores and density": (
        stores.nearest_stores,
        stores.store_proximity_features,
        stores.customer_density,
        stores.approx_customer_density,
        stores.store_feature_power,
    ),
    "Addresses and extracts": (
        addresses.ingest_address_files,
        addresses.geocode_request_batch,
        addresses.merge_geocode_batches,
        addresses.area_profile_flatten,
        warehouse.dump_query,
    ),
    "XML documents": (
        bureau.bureau_report_masking,
        bureau.mask_report_files,
        bureau.ingest_report_files,
        bureau.bureau_report_reduction,
        bureau.bureau_segment_audit,
        statements.statement_flatten,
        statements.statement_quarantine,
    ),
    "Retail partner": (
        retail.load_retail_feeds,
        retail.approx_retail_profile,
        retail.retail_bills,
        retail.retail_recency,
        retail.retail_lookback_stats,
        retail.retail_visit_patterns,
        retail.retail_feature_table,
        retail.retail_default_model,
    ),
    "Loyalty partner": (
        loyalty.loyalty_profile,
        loyalty.loyalty_activity_matrix,
        loyalty.loyalty_window_ratios,
        loyalty.loyalty_earn_burn,
        loyalty.loyalty_last_points,
        loyalty.loyalty_feature_table,
        loyalty.loyalty_product_scoring,
        loyalty.loyalty_model_development,
        loyalty.loyalty_gini_by_gap,
    ),
    "Payment partner": (
        payments.payment_profile_prep,
        payments.payment_share_features,
        payments.payment_band_interactions,
        payments.payment_default_model,
        payments.payment_parameter_search,
        payments.payment_importance_sweep,
        payments.payment_full_feature_model,
    ),
    "Direct-debit mandates": (
        mandates.mandate_features,
        mandates.mandate_woe_groups,
        mandates.mandate_woe_scorecard,
        mandates.mandate_default_model,
        mandates.mandate_learning_curve,
        mandates.mandate_feature_elimination,
        mandates.mandate_cross_validation,
        mandates.mandate_rescoring_drift,
    ),
    "Scoring with saved models": (
        saved_models.score_with_saved_models,
        saved_models.saved_model_scoring,
    ),
    "Bureau accounts": (
        accounts.account_fill_rates,
        accounts.account_value_frequencies,
        accounts.account_type_percentiles,
        accounts.approx_account_percentiles,
        accounts.account_repair,
        accounts.account_term_estimates,
        accounts.account_estimate_errors,
        accounts.affordability_ratios,
        accounts.affordability_feature_power,
    ),
    "Scorecard development": (
        samples.fixed_size_sample,
        samples.balanced_class_sample,
        samples.panel_stratum_cap,
        samples.split_and_fold_assignment,
        predictors.numeric_woe_binning,
        predictors.stepwise_selection,
        predictors.l1_penalty_path,
        predictors.predictor_clusters,
        predictors.early_warning_segments,
        blends.logistic_score_blend,
        blends.linear_score_blend,
        blends.score_calibration,
    ),
    "Monitoring": (
        monitoring.monthly_gini,
        monitoring.mature_gini_report,
        monitoring.approx_segment_gini,
        monitoring.roc_pr_curve,
        monitoring.score_cutoff_summary,
        monitoring.lift_ks_table,
        monitoring.decile_capture,
        monitoring.confusion_log_loss,
        monitoring.score_histogram,
        monitoring.score_stability_psi,
        monitoring.score_density,
        monitoring.case_column_profile,
        monitoring.label_correlations,
    ),
    "Streaming": (
        documents.mask_arriving_reports,
        documents.flatten_arriving_statements,
        upserts.track_delinquency_alerts,
        upserts.track_bill_totals,
        upserts.track_case_locations,
        drift.track_score_drift,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
