import random

from triagelake.operators.graph import connected_components


def smallest_reachable(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root if find(x) != x}


def test_components_of_chains_hubs_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)]
    links += [(900, i) for i in range(901, 1100)]
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    links += [(5, 5), (None, 7), (8, None), (101, 100), (101, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == smallest_reachable(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0
