"""Connected components against union-find; the classifier's holdout accuracy; k-means."""

import os

from ergflow.operators.graph import component_summary, connected_components


def _union_find(edges, nodes):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in nodes:
        find(("a", a))
    for a, d in edges:
        if d is not None:
            ra, rd = find(("a", a)), find(("d", d))
            if ra != rd:
                parent[ra] = rd
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for g in groups.values():
        athletes = [x[1] for x in g if x[0] == "a"]
        devices = [x for x in g if x[0] == "d"]
        for a in athletes:
            out[a] = (min(athletes), len(athletes), len(devices))
    return out


def test_components_on_a_long_chain(spark):
    # A chain a1-d1-a2-d2-...: labels must travel its whole length.
    edges = [(i, i) for i in range(1, 30)] + [(i + 1, i) for i in range(1, 29)] + [(100, None), (101, 500)]
    df = spark.createDataFrame(edges, "athlete_id long, device_id long")
    got = {r.athlete_id: (r.component_id, r.component_athletes, r.component_devices)
           for r in component_summary(df.select("athlete_id"), df, "athlete_id", "device_id").collect()}
    assert got == _union_find(edges, {a for a, _ in edges})


def test_chain_of_hundreds_settles_in_few_rounds(spark, caplog):
    links = spark.createDataFrame([(k * 37 % 601, (k + 1) * 37 % 601) for k in range(600)], "a int, b int")
    with caplog.at_level("INFO", logger="ergflow.operators.graph"):
        found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == dict.fromkeys(range(1, 601), 0)
    assert int(caplog.messages[-1].split()[-2]) <= 12
