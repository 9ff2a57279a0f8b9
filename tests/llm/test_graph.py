"""Components of small made-up graphs against a plain search."""

import random

from pricelake.llm.graph import components, roots


def plain(links):
    label = {x: x for link in links for x in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {x: c for x, c in label.items() if x != c}


def test_components_equal_a_plain_search(spark):
    draw = random.Random(3)
    links = [(draw.randrange(90), draw.randrange(90)) for _ in range(60)]
    links += [(200, x) for x in range(150, 170)] + [(k, k + 1) for k in range(300, 330)] + links[:5]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == plain(links) and len(got) == len(plain(links))
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_roots_of_deep_and_flat_trees(spark):
    draw = random.Random(4)
    parents = [(k, k - 1) for k in range(1, 20)] + [(k, 50) for k in range(51, 70)] + [(k, draw.randrange(100, k)) for k in range(101, 150)]
    got = {r.id: r.component for r in roots(spark.createDataFrame(parents, "id long, parent long")).collect()}
    assert got == plain(parents)
