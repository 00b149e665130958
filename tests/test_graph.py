"""Connected components against a plain search."""

import random

from staylens.operators import graph


def plain_components(n, edges):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return dict(enumerate(label))


def test_components_of_random_graphs_chains_and_stars(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    names = rng.sample(range(60, 360), 300)
    edges += list(zip(names[:200], names[1:200]))
    edges += [(names[299], name) for name in names[200:280]]
    vertices = spark.createDataFrame([(i,) for i in range(360)], "id long")
    frame = spark.createDataFrame([*edges, *edges[:5], (None, 3), (4, None)], "src long, dst long")
    found = {r["id"]: r["component"] for r in graph.connected_components(vertices, frame).collect()}
    assert found == plain_components(360, edges)


def test_without_edges_every_vertex_is_alone(spark):
    vertices = spark.createDataFrame([(1,), (2,)], "name long")
    none = spark.createDataFrame([], "src long, dst long")
    assert {tuple(r) for r in graph.connected_components(vertices, none, "name").collect()} == {(1, 1), (2, 2)}
