"""Raw folders round-trip exactly; bronze streams add each file once and survive restarts."""

import os
import pathlib
import uuid

from churnkit.schemas import EVENTS_RAW, USERS_RAW
from churnkit.session import list_data_files
from churnkit.sources.files import read_csv_folder, read_raw_folder, write_csv_folder, write_json_folder

# Invented raw rows for the test, with padding, newlines, accents, nulls and a long value.
USERS = [
    ("u1", " Ánne ", "O'Neil", "A@X.EXAMPLE ", "1 Rd\nApt 2\nTown", "WEBAPP", "FR", "01-01-2025 00:00:00",
     "03-01-2026 10:00:00", 1.0, 3.0, True),
    (None, None, "Lee", None, "2 Rd\nTown", None, "USA", "02-01-2025 00:00:00", "03-02-2026 10:00:00",
     None, None, False),
    ("u3", "Zoë", "Çelik", "z@x.example", "3 Rd " * 200, "webapp", "SPAIN", "03-01-2025 00:00:00",
     "03-03-2026 10:00:00", 0.0, 10.0, False),
]
EVENTS = [
    ("u1", "e1", "Android ", "03-01-2026 00:00:00", "view", "s1", "https://x.example/p?q=" + "a" * 2000),
    ("u1", "e1", "Android ", "03-01-2026 00:00:00", "view", "s1", "https://x.example/p?q=" + "a" * 2000),
    (None, "e2", None, "03-02-2026 00:00:00", None, None, "https://x.example/p,with,commas"),
    ("u2", "e3", "iOS", "01-20-2026 00:00:00", "click", "s2", 'https://x.example/"quoted"'),
]


def _dir(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"


def test_json_and_csv_round_trip(spark, scratch):
    users = spark.createDataFrame(USERS, USERS_RAW)
    events = spark.createDataFrame(EVENTS, EVENTS_RAW)
    udir, edir = _dir(scratch, "users"), _dir(scratch, "events")
    write_json_folder(users, udir, 3)
    write_csv_folder(events, edir, 4)
    write_csv_folder(events, edir, 4)
    assert len(list_data_files(spark, udir)) == 3 and len(list_data_files(spark, edir)) == 4
    for name in list_data_files(spark, edir):
        with open(os.path.join(edir, name), encoding="utf-8") as handle:
            assert handle.readline().strip() == ",".join(EVENTS_RAW.names)
    back_u = read_raw_folder(spark, "users", udir, USERS_RAW)
    back_e = read_raw_folder(spark, "events", edir, EVENTS_RAW)
    assert back_u.exceptAll(users).count() == 0 and users.exceptAll(back_u).count() == 0
    assert back_e.exceptAll(events).count() == 0 and events.exceptAll(back_e).count() == 0


def _land(df, folder, files=1):
    df.repartition(files).write.mode("append").option("header", "true") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(folder)


def _land_users(spark, folder, rows):
    """Add one file of invented users to a landing folder."""
    spark.createDataFrame(rows, "id string, firstname string").coalesce(1).write.mode("append").json(folder)


def test_line_breaks_in_events_survive(spark, scratch):
    row = ("u\n1", "e\r1", "i\r\nos", "d", 'a"b', "s,1", "https://x.example/p")
    events = spark.createDataFrame([row], EVENTS_RAW)
    write_csv_folder(events, f"{scratch}/breaks", 1)
    assert [tuple(r) for r in read_csv_folder(spark, f"{scratch}/breaks", EVENTS_RAW).collect()] == [row]
