"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.schemas import TIME_FORMAT

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha1_hex(c) -> Column:
    """SHA-1 of the UTF-8 bytes as 40 lower-case hex digits; null stays null."""
    return F.sha1(_col(c).cast("binary"))


def title_case(c) -> Column:
    """Upper-case the first character of each space-separated run, lower-case the rest."""
    return F.initcap(_col(c))


def parse_time(c, fmt: str = TIME_FORMAT) -> Column:
    """Parse zone-less text as a UTC timestamp, whatever the session's time zone.

    Text that does not fit the layout gives null instead of failing the job.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(fmt + " Z"))


def format_epoch(seconds) -> Column:
    """Print epoch seconds as ``MM-dd-yyyy HH:mm:ss`` UTC text, whatever the session zone."""
    s = _col(seconds).cast("long")
    day = F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))
    rest = F.pmod(s, F.lit(SECONDS_PER_DAY))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "MM-dd-yyyy"), F.lit(" "),
        two(F.floor(rest / 3600)), F.lit(":"), two(F.floor(F.pmod(rest, F.lit(3600)) / 60)),
        F.lit(":"), two(F.pmod(rest, F.lit(60))),
    )


def as_of_epoch(as_of) -> int | None:
    """Epoch seconds of a reference time given as UTC text or a datetime; None stays None."""
    if as_of is None:
        return None
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(as_of.timestamp())


def as_of_seconds(as_of=None) -> Column:
    """Epoch seconds of the reference time: UTC text, a datetime, or None for now."""
    epoch = as_of_epoch(as_of)
    return F.unix_seconds(F.current_timestamp()) if epoch is None else F.lit(epoch)


def as_of_sql(as_of=None) -> str:
    """The same reference time as Spark SQL text."""
    epoch = as_of_epoch(as_of)
    return "unix_seconds(current_timestamp())" if epoch is None else str(epoch)


def _utc_day(seconds: Column) -> Column:
    return F.floor(seconds / SECONDS_PER_DAY)


def days_between(end_seconds: Column, start) -> Column:
    """Whole calendar days (UTC) from the date of ``start`` to the date of the end time.

    ``end_seconds`` is epoch seconds (see :func:`as_of_seconds`); ``start`` is a
    timestamp column.  Time of day is ignored and the count is negative when the
    start is later.
    """
    return (_utc_day(end_seconds) - _utc_day(F.unix_seconds(_col(start)))).cast("int")


def to_int(c) -> Column:
    """Cast to int, cutting fractions toward zero; booleans give 0 and 1; bad values give null."""
    return _col(c).try_cast("int")


def rewrite_url_host(c, base: str, pattern: str = r"https?://.*?/") -> Column:
    """Replace every scheme-and-host prefix matched by ``pattern`` with ``base``."""
    replacement = base.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), pattern, replacement)


def uniform(seed: int, salt: str, *keys) -> Column:
    """Repeatable uniform number in [0, 1) drawn from a hash of the row key.

    The same seed, salt and key always give the same value, whatever the
    partitioning, so generated tables do not depend on how Spark splits work.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def uuid_text(seed: int, salt: str, *keys) -> Column:
    """Repeatable random UUID text (version-4 layout) from a hash of the row key."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[_col(k).cast("string") for k in keys]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def weighted_choice(u: Column, choices: list[tuple[object, float]]) -> Column:
    """Pick a value with the given relative weights (normalised to sum to 1) from a uniform draw."""
    total = float(sum(w for _, w in choices))
    expr = None
    cumulative = 0.0
    for i, (value, weight) in enumerate(choices):
        cumulative += weight / total
        lit = F.lit(value)
        if i == len(choices) - 1:
            expr = lit if expr is None else expr.otherwise(lit)
        else:
            cond = u < F.lit(cumulative)
            expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr
