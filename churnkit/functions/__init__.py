"""Column expressions shared by the jobs; all run inside the JVM."""

from churnkit.functions.columns import (
    as_of_epoch,
    as_of_seconds,
    as_of_sql,
    days_between,
    format_epoch,
    parse_time,
    rewrite_url_host,
    sha1_hex,
    title_case,
    to_int,
    uniform,
    uuid_text,
    weighted_choice,
)
