"""Run one job over a folder of shop tables: ``python -m churnkit <job> <data_dir>``.

The job's result is printed (``--rows`` rows) and every table the job stores is
left in the session's catalog and warehouse.
"""

from __future__ import annotations

import argparse

from churnkit.plans import (checks, cleaning, cohorts, events, features, generation, history, landing, modeling,
                            monitoring, page_tags, raw_files, scoring)
from churnkit.session import build_session

JOBS = {
    "clean-users": cleaning.build_silver_users,
    "clean-orders": cleaning.build_silver_orders,
    "clean-events": cleaning.build_silver_events,
    "order-stats": features.build_order_stats,
    "event-stats": features.build_event_stats,
    "churn-features": features.build_churn_features,
    "unscored-users": features.list_unscored_users,
    "features-view": features.publish_features_view,
    "order-histogram": features.build_order_count_histogram,
    "session-estimates": features.estimate_session_counts,
    "check-summary": checks.summarize_data_checks,
    "quarantine-negative-totals": checks.quarantine_negative_totals,
    "score-fixed": scoring.score_with_fixed_weights,
    "score-sql-function": scoring.score_through_sql_function,
    "rewrite-urls": events.rewrite_event_hosts,
    "training-set": modeling.select_training_rows,
    "train-model": modeling.train_and_save_model,
    "load-or-train-model": modeling.load_or_train_model,
    "score-model": modeling.score_with_model,
    "evaluate-model": modeling.evaluate_model,
    "landing-users": landing.parse_landing_users,
    "landing-orders": landing.parse_landing_orders,
    "landing-events": landing.parse_landing_events,
    "landing-quarantine": landing.store_landing_quarantine,
    "write-raw-files": raw_files.write_raw_files,
    "infer-raw-schemas": raw_files.infer_raw_schemas,
    "generate-users": generation.generate_users,
    "generate-orders": generation.generate_orders,
    "generate-events": generation.generate_events,
    "label-churn": generation.label_churn,
    "generate-raw-data": generation.generate_raw_data,
    "page-sections": page_tags.tag_page_sections,
    "order-attribution": history.attribute_orders,
    "feature-history": history.build_feature_history,
    "prediction-drift": monitoring.compare_predictions,
    "input-drift": monitoring.compare_inputs,
    "prediction-outcomes": monitoring.compare_outcomes,
    "campaign-emails": monitoring.list_campaign_emails,
    "cohort-report": cohorts.publish_cohort_report,
    "retrain-model": modeling.retrain_monthly,
    "profile-history": history.build_profile_history,
    "churn-reasons": scoring.name_churn_reasons,
    "redelivered-files": landing.list_redelivered_files,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnkit", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding shop_users.parquet, shop_orders.parquet, ...")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
