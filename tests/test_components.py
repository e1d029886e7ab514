"""Connected components of graphs, against their known answers."""

from churnkit.operators import components
from churnkit.operators.components import connect


def test_small_graph_needs_one_round(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "free_shuffles", lambda session: rounds.append(1))
    # A path of 300 nodes, a pair with a repeated edge, and a loop.
    edges = spark.createDataFrame([(k * 7 % 300, (k + 1) * 7 % 300) for k in range(299)] + [(900, 800), (800, 900), (5000, 5000)], "a long, b long").coalesce(1)
    got = {tuple(row) for row in connect(edges).collect()}
    assert got == {(k, 0) for k in range(300)} | {(800, 800), (900, 800)}
    assert len(rounds) == 1


def test_parts_joined_up_apart_are_connected(spark, monkeypatch):
    names = [f"n{k:03}" for k in range(200)]
    edges = spark.createDataFrame([(names[k], names[k + 1]) for k in range(199)], "a string, b string")
    assert {tuple(row) for row in connect(edges.repartition(4)).collect()} == {(name, "n000") for name in names}


def test_joining_up_in_small_steps_loses_no_connection(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(components, "NODES_AT_ONCE", 3)
    batches = [pa.RecordBatch.from_pydict({"a": [k + 1], "b": [k]}) for k in range(20)]
    left = {(a, b) for batch in components.join_locally(iter(batches)) for a, b in zip(*batch.to_pydict().values())}
    reached = {0}
    for _ in range(20):
        reached |= {node for edge in left if reached & set(edge) for node in edge}
    assert reached == set(range(21))
