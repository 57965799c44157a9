import random

from riskledger.operators.graph import connected_components


def test_long_chains_and_random_graphs(spark):
    rng = random.Random(4)
    order = [*range(3000)]
    rng.shuffle(order)
    pairs = [*zip(order, order[1:])] + [(10_000, 10_000), (None, 5), (20_001, 20_000), (20_000, 20_001)]
    pairs += [(30_000 + rng.randrange(200), 30_000 + rng.randrange(200)) for _ in range(120)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: find(x) for x in root}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
