"""Repeatable synthetic shop data, generated as Spark column expressions.

Every random value is a hash of (seed, column salt, row key), so the same seed
gives the same rows under any partitioning and at any size, and nothing is
collected to the driver.  Users come from ``spark.range``; orders and events
fan out from their parents with bounded ``posexplode`` calls.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import as_of_epoch, as_of_seconds, format_epoch, parse_time, uniform, uuid_text, weighted_choice
from churnkit.operators.features import user_platform
from churnkit.operators.rows import number_copies

# Demo layout: 133 old accounts plus cohorts i = 1..23 of 2000 + 200 i sign-ups,
# cohort i starting 30 (23 + 1 - i) days before the reference time.
OLD_USERS = 133
COHORTS = 23
COHORT_BASE = 2000
COHORT_STEP = 200

# Category weights (relative; a null value included).
CANAL_WEIGHTS = [("WEBAPP", 0.5), ("MOBILE", 0.1), ("PHONE", 0.3), (None, 0.01)]
PLATFORM_WEIGHTS = [("ios", 0.5), ("android", 0.1), ("other", 0.3), (None, 0.01)]
ACTION_WEIGHTS = [("view", 0.5), ("log", 0.1), ("click", 0.3), (None, 0.01)]
COUNTRIES = ["FR", "USA", "SPAIN"]
ID_NULL_RATE = 0.02
EVENTS_PER_ORDER = 4
SHOP_HOST = "https://shop.example.com/"

# Syllables and words from which invented names, streets, cities and pages are built.
SYLLABLES = ["an", "bel", "cor", "da", "el", "fa", "gan", "hal", "is", "jo", "ka", "lor",
             "mi", "nor", "os", "pel", "quin", "ra", "sel", "tor", "ur", "ve", "wen", "zu"]
STREET_KINDS = ["Street", "Road", "Avenue", "Lane", "Court", "Place", "Way", "Boulevard"]
TOWN_ENDINGS = ["ville", "port", "field", "haven", "mouth", "burg"]
PAGE_SECTIONS = ["product", "category", "cart", "checkout", "search", "account", "help", "offers"]

# The ten profile and activity rules that raise the chance of churn.
DEFAULT_CHURN_RULES = [
    "order_count >= 5 AND platform = 'ios'",
    "order_count = 3 AND gender = 0",
    "order_count = 2 AND gender = 1 AND age_group <= 3",
    "item_sum <= 1 AND platform = 'android'",
    "item_sum >= 10 AND platform = 'ios'",
    "event_count >= 4",
    "country = 'USA'",
    "days_since_creation >= 90",
    "age_group >= 7 AND gender = 0",
    "age_group <= 2 AND gender = 1",
]
CHURN_IF_RULE = 0.85
CHURN_OTHERWISE = 0.25

DAY = 86400
OLD_START = "2012-01-01 00:00:00"
OLD_END = "2015-12-31 00:00:00"


def _pick(words: list[str], u: Column) -> Column:
    """A word chosen by a uniform draw."""
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.floor(u * len(words)) + 1).cast("int"))


def _word(seed: int, salt: str, key: Column, parts: int = 2) -> Column:
    return F.concat(*[_pick(SYLLABLES, uniform(seed, f"{salt}{i}", key)) for i in range(parts + 1)])


def _nullable_id(seed: int, salt: str, key: Column) -> Column:
    return F.when(uniform(seed, f"{salt}-null", key) < ID_NULL_RATE, F.lit(None).cast("string")) \
        .otherwise(uuid_text(seed, salt, key))


def _time_in_month(seed: int, salt: str, key: Column, as_of) -> Column:
    """Epoch second uniform between the start of the reference month and the reference time."""
    ref = as_of_seconds(as_of)
    ref_day = F.floor(ref / DAY)
    start = (ref_day - (F.dayofmonth(F.date_from_unix_date(ref_day.cast("int"))) - 1)) * DAY
    span = ref - start
    return start + F.floor(uniform(seed, salt, key) * (span + 1)).cast("long")


def cohort_sizes(cohorts: int = COHORTS) -> list[int]:
    return [COHORT_BASE + COHORT_STEP * i for i in range(1, cohorts + 1)]


def synth_users(spark: SparkSession, seed: int = 0, as_of=None, cohorts: int = COHORTS,
                old_users: int = OLD_USERS, partitions: int | None = None) -> DataFrame:
    """Raw users: ``old_users`` old accounts plus growing monthly sign-up cohorts.

    Columns are those of the raw users export without ``churn``, plus ``_key``,
    the generator's row key, which children use to draw their own values.
    """
    sizes = cohort_sizes(cohorts)
    total = old_users + sum(sizes)
    rows = spark.range(0, total, 1, partitions or spark.sparkContext.defaultParallelism)
    key = F.col("id")
    bound = old_users
    expr = F.when(key < bound, F.lit(0))
    for i, size in enumerate(sizes, start=1):
        bound += size
        expr = expr.when(key < bound, F.lit(i))
    cohort = expr.otherwise(F.lit(cohorts))
    ref = as_of_seconds(as_of)
    ref_day = F.floor(ref / DAY)
    cohort_day = ref_day - 30 * (cohorts + 1 - F.col("_cohort")) + F.floor(uniform(seed, "signup", key) * 30)
    old_lo = int(math.floor(as_of_epoch(OLD_START) / DAY))
    old_hi = int(math.floor(as_of_epoch(OLD_END) / DAY))
    old_day = F.lit(old_lo) + F.floor(uniform(seed, "signup-old", key) * (old_hi - old_lo + 1))
    first = F.initcap(_word(seed, "first", key, 1))
    last = F.initcap(_word(seed, "last", key, 2))
    company = _word(seed, "company", key, 1)
    street = F.concat_ws(" ", (F.floor(uniform(seed, "house", key) * 9899) + 100).cast("string"),
                         F.initcap(_word(seed, "street", key, 1)), _pick(STREET_KINDS, uniform(seed, "kind", key)))
    town = F.concat(F.initcap(_word(seed, "town", key, 1)), _pick(TOWN_ENDINGS, uniform(seed, "ending", key)))
    state = F.upper(F.concat(_pick(list("ABCDEFGHJKLMNPRSTVWY"), uniform(seed, "st1", key)),
                             _pick(list("ABCDEFGHJKLMNPRSTVWY"), uniform(seed, "st2", key))))
    zip_code = F.lpad((F.floor(uniform(seed, "zip", key) * 99999)).cast("int").cast("string"), 5, "0")
    return rows.withColumn("_cohort", cohort).select(
        _nullable_id(seed, "user-id", key).alias("id"),
        first.alias("firstname"),
        last.alias("lastname"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("@"), company, F.lit(".example"))).alias("email"),
        F.concat(street, F.lit("\n"), town, F.lit(", "), state, F.lit(" "), zip_code).alias("address"),
        weighted_choice(uniform(seed, "canal", key), CANAL_WEIGHTS).alias("canal"),
        _pick(COUNTRIES, uniform(seed, "country", key)).alias("country"),
        format_epoch(F.when(F.col("_cohort") == 0, old_day).otherwise(cohort_day) * DAY).alias("creation_date"),
        format_epoch(_time_in_month(seed, "last-activity", key, as_of)).alias("last_activity_date"),
        F.when(uniform(seed, "gender", key) < 0.3, F.lit(0.0)).otherwise(F.lit(1.0)).alias("gender"),
        F.round(uniform(seed, "age", key) * 10).alias("age_group"),
        key.alias("_key"),
    )


def _keyed(df: DataFrame, key_col: str | None) -> DataFrame:
    """``df`` with a ``_key`` column: the given key, or the row's values and copy number."""
    if key_col:
        return df if key_col == "_key" else df.withColumnRenamed(key_col, "_key")
    numbered = number_copies(df, "_copy")
    cols = list(df.columns)
    return numbered.select(*cols, F.xxhash64(*[F.col(c) for c in cols], F.col("_copy")).alias("_key"))


def order_count(seed: int, key: Column) -> Column:
    """Orders per user: max(floor(max(X, 0)) - 1, 0) with X ~ Normal(3, 2) (Box-Muller)."""
    u1 = F.lit(1.0) - uniform(seed, "orders-n1", key)
    u2 = uniform(seed, "orders-n2", key)
    x = F.lit(3.0) + F.lit(2.0) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.greatest(F.floor(F.greatest(x, F.lit(0.0))) - 1, F.lit(0)).cast("int")


def synth_orders(users: DataFrame, seed: int = 0, as_of=None, key_col: str | None = None) -> DataFrame:
    """Raw orders for each user row (null ids included): ids, times, item counts and amounts.

    Returns the raw orders columns plus ``_key``, the order's row key.
    """
    keyed = users.select("id", F.col(key_col).alias("_key")) if key_col else _keyed(users, None)
    parent = F.col("_key")
    fanned = keyed.select(F.col("id").alias("user_id"), parent.alias("_parent"),
                          F.posexplode(F.array_repeat(F.lit(0), order_count(seed, parent))).alias("_n", "_x"))
    key = F.xxhash64(F.col("_parent"), F.col("_n"))
    u_items = uniform(seed, "items", key)
    items = F.when(u_items < 0.25, F.lit(1.0)).when(u_items < 0.75, F.lit(2.0)).otherwise(F.lit(3.0))
    price = F.round(F.lit(10.0) + F.lit(30.0) * uniform(seed, "price", key))
    return fanned.select(
        "user_id",
        _nullable_id(seed, "order-id", key).alias("id"),
        format_epoch(_time_in_month(seed, "order-time", key, as_of)).alias("transaction_date"),
        items.alias("item_count"),
        (items * price).alias("amount"),
        key.alias("_key"),
    )


def synth_events(orders: DataFrame, seed: int = 0, as_of=None, key_col: str | None = None) -> DataFrame:
    """Four raw app events per order, carrying the order's user id (null kept)."""
    keyed = orders.select("user_id", F.col(key_col).alias("_key")) if key_col else _keyed(orders, None)
    fanned = keyed.select("user_id", F.col("_key").alias("_parent"),
                          F.posexplode(F.array_repeat(F.lit(0), EVENTS_PER_ORDER)).alias("_n", "_x"))
    key = F.xxhash64(F.col("_parent"), F.col("_n"))
    slug = F.concat_ws("-", _word(seed, "page-a", key, 1), _word(seed, "page-b", key, 1),
                       (F.floor(uniform(seed, "page-n", key) * 99999)).cast("int").cast("string"))
    url = F.concat(F.lit(SHOP_HOST), _pick(PAGE_SECTIONS, uniform(seed, "section", key)), F.lit("/"), slug)
    return fanned.select(
        "user_id",
        _nullable_id(seed, "event-id", key).alias("event_id"),
        weighted_choice(uniform(seed, "platform", key), PLATFORM_WEIGHTS).alias("platform"),
        format_epoch(_time_in_month(seed, "event-time", key, as_of)).alias("date"),
        weighted_choice(uniform(seed, "action", key), ACTION_WEIGHTS).alias("action"),
        _nullable_id(seed, "session-id", key).alias("session_id"),
        url.alias("url"),
    )


def synth_churn_labels(users: DataFrame, orders: DataFrame, events: DataFrame, seed: int = 0, as_of=None,
                       rules: list[str] = DEFAULT_CHURN_RULES, key_col: str | None = None) -> DataFrame:
    """Label each user row with a non-null id, orders and events: churn with chance
    0.85 when any rule holds, else 0.25, drawn independently per row.

    Returns the users' raw columns with ``churn`` replaced, plus ``_rule``
    (whether any rule held) and ``_key`` (the row key).  Rules are SQL predicates over ``order_count``, ``item_sum``, ``event_count``,
    ``platform`` (one of the user's event platforms), the user's raw columns and
    ``days_since_creation`` (whole days from the parsed creation date to ``as_of``).
    """
    raw_cols = [c for c in users.columns if c not in ("churn", "_key") and c != key_col]
    keyed = _keyed(users.select(*raw_cols, *([key_col] if key_col else [])), key_col)
    buys = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("item_count").alias("item_sum"))
    acts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))
    plat = user_platform(events.where(F.col("user_id").isNotNull()))
    stats = buys.join(acts, "user_id").join(plat, "user_id")
    joined = keyed.where(F.col("id").isNotNull()).join(stats, keyed["id"] == stats["user_id"], "inner")
    ref = as_of_seconds(as_of)
    days = (F.floor(ref / DAY) - F.floor(F.unix_seconds(parse_time("creation_date")) / DAY)).cast("int")
    with_days = joined.withColumn("days_since_creation", days)
    any_rule = F.lit(False)
    for rule in rules:
        any_rule = any_rule | F.coalesce(F.expr(f"({rule})"), F.lit(False))
    chance = F.when(any_rule, F.lit(CHURN_IF_RULE)).otherwise(F.lit(CHURN_OTHERWISE))
    churn = uniform(seed, "churn", F.col("_key")) < chance
    return with_days.select(*raw_cols, churn.alias("churn"), any_rule.alias("_rule"), F.col("_key"))
