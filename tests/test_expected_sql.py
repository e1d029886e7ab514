"""Each job with expected-result SQL equals that SQL run by DuckDB over the same tables."""

from datetime import date

import duckdb
import numpy as np
import pandas as pd
import pytest

from churnkit.plans import checks, cleaning, cohorts, events, features, history, identities, landing, modeling, monitoring, scoring

CASES = {
    "clean_users": (cleaning.build_silver_users, cleaning.CLEAN_USERS_SQL),
    "clean_orders": (cleaning.build_silver_orders, cleaning.CLEAN_ORDERS_SQL),
    "clean_events": (cleaning.build_silver_events, cleaning.CLEAN_EVENTS_SQL),
    "order_stats": (features.build_order_stats, features.ORDER_STATS_SQL),
    "event_stats": (features.build_event_stats, features.EVENT_STATS_SQL),
    "churn_features": (features.build_churn_features, features.CHURN_FEATURES_SQL),
    "unscored_users": (features.list_unscored_users, features.UNSCORED_USERS_SQL),
    "features_view": (features.publish_features_view, features.CHURN_FEATURES_SQL),
    "histogram": (features.build_order_count_histogram, features.ORDER_COUNT_HISTOGRAM_SQL),
    "user_id_unique": (checks.find_duplicate_user_ids, checks.USER_ID_UNIQUE_SQL),
    "user_id_not_null": (checks.find_null_user_ids, checks.USER_ID_NOT_NULL_SQL),
    "churn_accepted": (checks.find_bad_churn_labels, checks.CHURN_ACCEPTED_SQL),
    "order_id_unique": (checks.find_duplicate_order_ids, checks.ORDER_ID_UNIQUE_SQL),
    "order_user_exists": (checks.find_orphan_orders, checks.ORDER_USER_EXISTS_SQL),
    "user_total": (checks.find_negative_totals, checks.USER_TOTAL_NONNEGATIVE_SQL),
    "quarantine": (checks.quarantine_negative_totals, checks.USER_TOTAL_NONNEGATIVE_SQL),
    "check_summary": (checks.summarize_data_checks, checks.DATA_CHECK_SUMMARY_SQL),
    "score_fixed": (scoring.score_with_fixed_weights, scoring.SCORE_CHURN_FIXED_SQL),
    "score_function": (scoring.score_through_sql_function, scoring.CHURN_SCORE_FUNCTION_SQL),
    "url_rewrite": (events.rewrite_event_hosts, events.URL_HOST_REWRITE_SQL),
    "training_set": (modeling.select_training_rows, modeling.TRAINING_SET_SQL),
    "order_attribution": (history.attribute_orders, history.ORDER_ATTRIBUTION_SQL),
    "feature_history": (history.build_feature_history, history.FEATURE_HISTORY_SQL),
    "profile_history": (history.build_profile_history, history.PROFILE_HISTORY_SQL),
    "churn_reasons": (scoring.name_churn_reasons, scoring.CHURN_REASONS_SQL),
    "redelivered_files": (landing.list_redelivered_files, landing.REDELIVERED_FILES_SQL),
    "prediction_drift": (monitoring.compare_predictions, monitoring.PREDICTION_DRIFT_SQL),
    "input_drift": (monitoring.compare_inputs, monitoring.INPUT_DRIFT_SQL),
    "prediction_outcomes": (monitoring.compare_outcomes, monitoring.PREDICTION_OUTCOMES_SQL),
    "campaign_emails": (monitoring.list_campaign_emails, monitoring.CAMPAIGN_EMAILS_SQL),
    "customer_identities": (identities.link_customers, identities.CUSTOMER_IDENTITIES_SQL),
    "cohort_report": (cohorts.publish_cohort_report, cohorts.COHORT_REPORT_SQL),
}
TABLES = ["shop_users", "shop_orders", "app_events", "churn_weights", "churn_predictions_feb", "churn_predictions_mar", "landing_lines"]


def normalize(pdf):
    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for v in rec:
            if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and v != v):
                row.append(None)
            elif isinstance(v, (list, np.ndarray)):
                row.append(list(v))
            elif type(v) is date:
                row.append(str(pd.Timestamp(v)))
            elif isinstance(v, pd.Timestamp):
                row.append(str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v))
            elif hasattr(v, "item") or isinstance(v, (int, float)) and not isinstance(v, bool):
                x = v.item() if hasattr(v, "item") else v
                row.append(round(float(x), 6) if isinstance(x, float) and not float(x).is_integer() else
                           (int(x) if isinstance(x, float) else x))
            else:
                row.append(v)
        out.append(tuple("<null>" if x is None else str(x) for x in row))
    return sorted(out)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, test_data):
    folder = f"{test_data}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sample, name):
    folder, con = sample
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    expected = con.execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    assert normalize(got) == normalize(expected)
