"""The physical plans keep their large-scale shape: reductions before shuffles,
joins on existing partitioning, filters pushed into the Parquet scans."""

import re

import pytest

from churnkit.operators import features as feat
from churnkit.plans.inputs import cleaned_inputs


def plan_text(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture()
def large_shape(spark):
    """Plan as on a large cluster: no broadcast of data-sized sides, no runtime re-planning."""
    keys = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_platform_choice_reduces_pairs_first(spark, test_data, large_shape):
    _, _, events = cleaned_inputs(spark, f"{test_data}/sf0.001")
    plan = plan_text(feat.user_platform(events))
    assert "HashAggregate(keys=[user_id, platform], functions=[partial_count(1)]" in plan
    scan_side = plan[plan.index("partial_count(1)"):]
    assert "SortAggregate" not in scan_side


def test_feature_table_shuffles_once_per_aggregate(spark, test_data, large_shape):
    users, orders, events = cleaned_inputs(spark, f"{test_data}/sf0.001")
    plan = plan_text(feat.churn_features(users, orders, events))
    # users once; order stats once; distinct sessions twice; platform pairs twice.
    assert plan.count("Exchange hashpartitioning") == 6
    assert "SortMergeJoin [user_id], [user_id], Inner" in plan
    assert "coalesce(user_id" not in plan
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 4 and all("isnotnull" in line for line in scans)
