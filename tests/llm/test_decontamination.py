import random
import re

import pyarrow as pa

from socialpulse.llm import decontamination
from tests.llm.helpers import ODD_TEXTS, documents


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_hand(text, items, width=13):
    """Hit words and items, window by window."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        for i in range(max(len(theirs) - width, 0) + 1 if theirs else 0):
            window = theirs[i : i + width]
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_hits_equal_a_search_by_hand(spark):
    dice = random.Random(3)
    draw = lambda n: " ".join(dice.choices(["Ab", "c", "dé", "e-f", "9"], k=n))
    items = [(1, draw(20)), (10, draw(13)), (2, "c Ab c"), (3, ""), (4, None), (5, draw(40)), (6, "cat, SAT on")]
    texts = ODD_TEXTS[:11] + [draw(dice.randrange(80)) for _ in range(60)]
    texts += [f"{draw(9)} {dice.choice(items[:2])[1]} {draw(9)}" for _ in range(20)] + [items[5][1][9:]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.judge_contamination(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        row = rows[10 * i]
        assert (row.n_words, row.n_hit, row["items"]) == by_hand(text, items), repr(text)
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)


def longest_by_hand(text, passage, width):
    """Spans of a text's words that stand in a passage and are not part of a longer one."""
    own, theirs = words(text), words(passage)
    width = min(width, len(theirs))
    best = []
    for i in range(len(own)):
        most = 0
        for j in range(len(theirs)):
            n = 0
            while i + n < len(own) and j + n < len(theirs) and own[i + n] == theirs[j + n]:
                n += 1
            most = max(most, n)
        if most >= max(width, 1) and (not best or i + most > best[-1][1]):
            best.append((i, i + most))
    return best


def test_longest_matches_stand_word_for_word_in_the_item(spark, monkeypatch):
    dice = random.Random(4)
    draw = lambda n: " ".join(dice.choices("ab", k=n))
    passage = [f"w{i}" for i in range(20)]
    items = [("jump", " ".join(passage)), ("same", "a " * 30), ("short", "b a"), (None, "x y z"), *[(f"i{i}", draw(40)) for i in range(6)]]
    texts = [" ".join(passage[:13] + passage[5:18]), "a " * 50, "x y z", None, *[draw(60) for _ in range(20)]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part_bytes, held in ((1 << 20, 1 << 20), (60, 0)):
        monkeypatch.setattr(decontamination, "HELD_BYTES", held)
        found = decontamination.benchmark_matches(documents(spark, texts), benchmark, 5, part_bytes).collect()
        for row in found:
            text = texts[row.doc_id // 10]
            expected = [(name, *span) for name, passage_text in items for span in longest_by_hand(text, passage_text, 5)]
            assert sorted(map(tuple, row.matches), key=str) == sorted(expected, key=str), text


def test_places_compared_in_pieces_give_the_same_matches(monkeypatch):
    dice = random.Random(5)
    texts = pa.array([" ".join(dice.choices("ab", k=200)) for _ in range(5)])
    queries = decontamination.benchmark_queries(pa.array(list("vwxyz")), texts, 4)
    words, bounds = decontamination._words(texts)
    whole = decontamination.longest_matches(words, bounds, queries)
    monkeypatch.setattr(decontamination, "PAIRS", 7)
    assert len(whole) and (decontamination.longest_matches(words, bounds, queries) == whole).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.judge_contamination(documents(spark), none).where("contaminated").count() == 0
    assert decontamination.judge_contamination(documents(spark, []), none).count() == 0
