"""Job that tells which profiles belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators.identities import find_identities
from churnkit.plans.inputs import read_source

CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE p AS (
    SELECT DISTINCT id, nullif(lower(trim(email)), '') AS email, nullif(lower(trim(firstname)), '') AS firstname,
           nullif(lower(trim(lastname)), '') AS lastname, nullif(lower(trim(address)), '') AS address
    FROM shop_users WHERE id IS NOT NULL),
links AS (
    SELECT a.id AS a, b.id AS b FROM p a JOIN p b USING (email)
    UNION SELECT a.id, b.id FROM p a JOIN p b USING (firstname, lastname, address)),
reached AS (
    SELECT id, id AS other FROM p
    UNION SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other)
SELECT id AS user_id, min(other) AS person_id, count(DISTINCT other) AS id_count FROM reached GROUP BY id
"""


def link_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id with the person it belongs to, so that each customer counts once."""
    return find_identities(read_source(spark, data_dir, "shop_users"))
