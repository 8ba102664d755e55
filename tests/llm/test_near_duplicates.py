import random

import pytest

from socialpulse.llm import components, near_duplicates
from tests.llm.helpers import ODD_TEXTS, documents


def shingles(text, size):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\x0b", " ").split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def by_hand(texts, size, percent=80):
    """Component of each text by comparing all pairs."""
    sets = [shingles(t, size) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [len(s) for s in sets], label


@pytest.mark.parametrize("size", [4, 5])
def test_components_equal_a_comparison_of_all_pairs(spark, size):
    dice = random.Random(size)
    draw = lambda n: [f"w{dice.randrange(3000)}" for _ in range(n)]
    texts = [t for t in ODD_TEXTS if t != " "]
    texts = [" ".join((t or "").split()) if t and "\x85" in t else t for t in texts]
    for _ in range(12):  # chains and stars of copies with a few words changed
        copy = draw(dice.choice([8, 60, 200]))
        for _ in range(dice.randrange(1, 14)):
            texts.append(" ".join(copy).upper() if dice.random() < 0.2 else "\t".join(copy))
            for _ in range(dice.randrange(3)):
                copy[dice.randrange(len(copy))] = draw(1)[0]
    base = draw(150)
    for _ in range(40):  # copies that are closer to the first text than to each other
        copy = list(base)
        for at in dice.sample(range(150), 3):
            copy[at] = draw(1)[0]
        texts.append(" ".join(copy))
    dice.shuffle(texts)
    counts, labels = by_hand(texts, size)
    rows = {r.doc_id // 10: r for r in near_duplicates.near_duplicates(documents(spark, texts), size).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == counts
    assert [rows[i].component_id // 10 for i in range(len(texts))] == labels
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_long_chains_join_up(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 99), (5, 5)], "a long, b long")
    found = dict(map(tuple, components.connected(links).collect()))
    assert found == {**{i: 0 for i in range(1, 61)}, 100: 99}
