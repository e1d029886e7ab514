"""Profiles of one person over made-up rows with chains, padding, repeats and missing values."""

from churnkit.operators.identities import find_identities

SCHEMA = "id string, email string, firstname string, lastname string, address string, node string"


def test_chains_padding_and_missing_values(spark):
    rows = [("d", "X@shop.example ", "Ann", "Lee", "1 Road"), ("c", "x@shop.example", None, "Lee", "1 Road"), ("b", None, " ANN", "lee ", "1 road"),
            ("b", "b@shop.example", None, None, None), ("a", "B@SHOP.example", "Bo", "Ek", ""), ("e", " ", "Bo", "Ek", ""), ("f", "", "Bo", "Ek", None),
            (None, "x@shop.example", "Ann", "Lee", "1 Road"), ("É", None, None, None, None)]
    users = spark.createDataFrame([(*row, "x") for row in rows + rows[:3]], SCHEMA)
    expected = {("a", "a", 4), ("b", "a", 4), ("c", "a", 4), ("d", "a", 4), ("e", "e", 1), ("f", "f", 1), ("É", "É", 1)}
    found = [tuple(r) for r in find_identities(users).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert find_identities(users.limit(0)).count() == 0
