"""Influence, names and discussions on small tables worked out by hand or solved exactly."""

from __future__ import annotations

import numpy as np
import pytest

from socialpulse import schemas
from socialpulse.operators import activity, discussions, influence, names
from socialpulse.plans import publish
from tests.helpers import utc

AT = utc("2010-02-04 10:00")


def follows(spark, pairs):
    return spark.createDataFrame([(i, AT, a, b, 10) for i, (a, b) in enumerate(pairs)], schemas.FRIENDSHIPS)


def exact_influence(pairs):
    users = sorted({u for pair in pairs for u in pair})
    n = len(users)
    moves = np.zeros((n, n))
    for source in users:
        to = {b for a, b in pairs if a == source and b != source}
        for target in to or users:
            moves[users.index(target), users.index(source)] = 1 / len(to or users)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("pairs", [
    [(1, 2), (2, 1), (2, 3), (1, 2), (4, 4), (5, 3)],
    [(i, (i + 1) % 6) for i in range(6)],  # a ring loses nothing
    [(i, 0) for i in range(1, 40)] + [(0, 1), (3, 4), (4, 3)],
    [(int(a), int(b)) for a, b in np.random.default_rng(2).integers(0, 60, (200, 2))],
])
def test_influence_equals_exact_solution(spark, pairs):
    found = {r.user_id: r.influence for r in influence.user_influence(follows(spark, pairs)).collect()}
    wanted = exact_influence(pairs)
    assert found.keys() == wanted.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[u] == pytest.approx(wanted[u], rel=0.001) for u in wanted)


def test_no_follows_no_influence(spark):
    assert influence.user_influence(follows(spark, [])).count() == 0


def test_names_ignore_padding_and_composition(spark):
    """Invented names: two spellings of the accent, several kinds of space, and a tie."""
    rows = [(1, "Aná Li"), (1, "　Aná Li\x85"), (1, "ana li"), (2, " \t"), (2, ""),
            (3, "b"), (3, "B"), (4, "\x1cx")]
    table = spark.createDataFrame(rows, "user_id long, user_name string")
    found = {r.user_id: r.display_name for r in names.display_names(table.limit(3), table.subtract(table.limit(3))).collect()}
    assert found == {1: "An\u00e1 Li", 2: None, 3: "B", 4: "\x1cx"}


def test_discussion_counts_replies_and_people_once(spark):
    posts = spark.createDataFrame([(1, AT, 7, 1, "p", "n"), (5, AT, 7, 9, "p", "n"), (2, AT, 8, 2, "q", "n")], schemas.POSTS)
    later = utc("2010-02-04 12:00")
    comments = spark.createDataFrame([
        (1, AT, 100, 3, "c", "n", None, 7), (2, later, 101, 4, "c", "n", 100, None),
        (3, AT, 102, 3, "c", "n", 101, None), (9, utc("2010-02-05 00:00"), 102, 5, "c", "n", None, 8),
        (4, AT, 103, 6, "c", "n", 999, None), (5, AT, 104, 6, "c", "n", None, 55),
    ], schemas.COMMENTS)
    found = sorted(map(tuple, discussions.post_discussions(posts, comments).collect()))
    assert found == [(7, 1, AT, 1, 2, 2, later), (8, 2, AT, 0, 0, 0, None), (55, None, None, 1, 0, 1, AT)]


def test_retention_by_hand(spark):
    """User 1 is active in weeks 0 and 2, user 2 in weeks 0 and 1, user 3 from week 1 on."""
    days = {1: ["2010-02-04", "2010-02-18"], 2: ["2010-02-05", "2010-02-11"], 3: ["2010-02-12", "2010-02-19"]}
    rows = [(i, utc(f"{d} 01:00"), 10 * u + i, u, "p", "n") for u, ds in days.items() for i, d in enumerate(ds)]
    found = activity.retention(follows(spark, []), spark.createDataFrame(rows, schemas.POSTS),
                               spark.createDataFrame([], schemas.COMMENTS))
    first, second = utc("2010-02-04 00:00"), utc("2010-02-11 00:00")
    assert sorted(map(tuple, found.collect())) == [
        (first, 0, 2, 2), (first, 1, 2, 1), (first, 2, 2, 1), (second, 0, 1, 1), (second, 1, 1, 1)]


def test_applying_corrections_gives_the_new_points(spark):
    old = [("a", 1, "x", 1, None), ("a", 1, "y", 2, None), ("a", 2, "x", None, "t"), ("a", 3, "x", None, None)]
    new = [("a", 1, "x", 1, None), ("a", 1, "y", 3, None), ("b", 2, "x", None, "t"), ("a", 3, "x", None, None)]
    changes = publish.corrections(*(spark.createDataFrame(p, schemas.POINTS) for p in (old, new))).collect()
    store = {tuple(p[:3]): tuple(p[3:]) for p in old}
    for c in changes:
        key = (c.series, c.time_ms, c.field)
        assert (c.action == "add") == (key not in store)
        if c.action == "remove":
            del store[key]
        else:
            store[key] = c.new_long, c.new_str
    assert store == {tuple(p[:3]): tuple(p[3:]) for p in new} and len(changes) == 3
