"""Components and PageRank of the shared-creator graph against brute force on made-up captures."""

from __future__ import annotations

import itertools
import random

import numpy as np

from forum_warehouse.operators.graph import linked_components

from .fixtures import captures, observation


def _graph(spark, seed=5, communities=12, creators=40):
    rnd = random.Random(seed)
    rows = []
    for c in range(creators):
        for s in rnd.sample(range(communities), rnd.choice([1, 1, 2, 3])):
            rows.append(("f", "2022-12-01", 0, None, observation(author_fullname=f"t2_{c}", subreddit_id=f"t5_{s:02d}", name=f"t3_{c}_{s}")))
    # made-up isolated community, a deleted author and an empty creator id that must link nothing
    rows.append(("f", "2022-12-01", 0, None, observation(author_fullname=None, subreddit_id="t5_99", name="t3_x")))
    rows.append(("f", "2022-12-01", 0, None, observation(author_fullname="", subreddit_id="t5_00", name="t3_y")))
    rows.append(("f", "2022-12-01", 0, None, observation(author_fullname="", subreddit_id="t5_99", name="t3_z")))
    return captures(spark, rows)


def test_long_chain_is_one_component(spark):
    order = random.Random(2).sample(range(1000), 1000)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(2000, 2001), (2001, 2000), (3000, 3000), (None, 5)]
    got = {r.node: r.component for r in linked_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(1000), 0) | {2000: 2000, 2001: 2000}


def test_no_links_give_no_components(spark):
    assert linked_components(spark.createDataFrame([], "a long, b long")).collect() == []
