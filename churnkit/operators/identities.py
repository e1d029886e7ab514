"""Profiles that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.components import connect

#: Profiles that agree in all columns of one of these belong to one person.
SHARED = (("email",), ("firstname", "lastname", "address"))


def plain_text(name: str) -> Column:
    """The column without outer spaces and in lower case; null where nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(name))), F.lit(""))


def find_identities(users: DataFrame) -> DataFrame:
    """``user_id``, ``person_id`` and ``id_count`` of every distinct ``id`` of raw ``users``.

    Ids are one person when they share an email, or name and address, directly or
    through others; ``person_id`` is the least of them.  Rows without an id are left out.

    Every id is tied to the least id with the same values, found by a hash aggregate, so
    an address that many profiles share costs one link for each and no pairs.
    """
    profiles = users.where("id is not null").select(
        F.col("id").alias("user_id"), *[plain_text(name).alias(name) for names in SHARED for name in names])
    links = None
    for names in SHARED:
        known = profiles.dropna(subset=list(names)).select("user_id", *names).distinct()
        least = known.groupBy(*names).agg(F.min("user_id").alias("least"), F.count("*").alias("ids")).where("ids > 1")
        tied = known.join(least, list(names)).select(F.col("user_id").alias("a"), F.col("least").alias("b"))
        links = tied if links is None else links.union(tied)
    people = (profiles.select("user_id").distinct().join(connect(links), F.col("user_id") == F.col("node"), "left")
              .select("user_id", F.coalesce("component", "user_id").alias("person_id")))
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("id_count")), "person_id").select("user_id", "person_id", "id_count")
