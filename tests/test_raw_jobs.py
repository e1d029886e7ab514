"""The raw-folder jobs over a sample of the source tables."""

from churnkit.plans import raw_files

USERS_INFERRED = [("address", "string"), ("age_group", "double"), ("canal", "string"), ("churn", "boolean"),
                  ("country", "string"), ("creation_date", "string"), ("email", "string"), ("firstname", "string"),
                  ("gender", "double"), ("id", "string"), ("last_activity_date", "string"), ("lastname", "string")]
ORDERS_INFERRED = [("amount", "double"), ("id", "string"), ("item_count", "double"), ("transaction_date", "string"),
                   ("user_id", "string")]
EVENTS_HEADER = ["user_id", "event_id", "platform", "date", "action", "session_id", "url"]


def test_write_raw_files_counts(spark, test_data):
    folder = f"{test_data}/sf0.001"
    report = {r["entity"]: (r["files"], r["rows"]) for r in raw_files.write_raw_files(spark, folder).collect()}
    sizes = {e: spark.read.parquet(f"{folder}/{t}.parquet").count() for e, t in raw_files.SOURCE_TABLES.items()}
    assert report == {"users": (100, sizes["users"]), "orders": (10, sizes["orders"]), "events": (20, sizes["events"])}


def test_inferred_schemas(spark, test_data):
    rows = raw_files.infer_raw_schemas(spark, f"{test_data}/sf0.001").collect()
    by_entity = {}
    for r in sorted(rows, key=lambda r: (r["entity"], r["position"])):
        by_entity.setdefault(r["entity"], []).append((r["column"], r["type"]))
    assert by_entity["users"] == USERS_INFERRED
    assert by_entity["orders"] == ORDERS_INFERRED
    assert by_entity["events"] == [(c, "string") for c in EVENTS_HEADER]


def test_command_line_runs_a_job(spark, test_data, capsys):
    from churnkit.__main__ import JOBS, main

    assert "churn-features" in JOBS and len(JOBS) == 43
    main(["order-histogram", f"{test_data}/sf0.001", "--rows", "3"])
    out = capsys.readouterr().out
    assert "bin" in out and "users" in out
