import random

import numpy as np
import pytest

from socialpulse.llm import repeated_passages
from tests.llm.helpers import ODD_TEXTS, documents


def by_hand(texts, length=50):
    """What is left of each text, passage by passage."""
    seen, left = set(), []
    for text in texts:
        whole = (text or "").encode()
        passages = [whole[i : i + length] for i in range(len(whole) - length + 1)]
        gone = np.zeros(len(whole), bool)
        for i, passage in enumerate(passages):
            if passage in seen:
                gone[i : i + length] = True
        seen.update(passages)
        left.append(bytes(np.frombuffer(whole, np.uint8)[~gone]))
    return left


@pytest.mark.parametrize("bucket_rows", [150_000, 60])
def test_rest_equals_a_comparison_of_all_passages(spark, bucket_rows):
    """Copies, shared lines and passages of 49 to 51 bytes; small buckets split them."""
    dice = random.Random(8)
    draw = lambda n: "".join(dice.choices("abcdé \x00\n", k=n))
    line, whole = "Released to everybody under terms that nobody has read yet.", draw(700)
    texts = ODD_TEXTS[:12] + [draw(dice.randrange(400)) for _ in range(40)]
    texts += [draw(dice.randrange(60)) + line + draw(dice.randrange(60)) for _ in range(120)]
    texts += [draw(30) + whole[100 : 100 + n] + draw(30) for n in (30, 44, 46, 48, 49, 50, 51, 52, 90) for _ in range(4)]
    texts += [whole, whole, whole[:300] + "!" + whole[300:], whole[60:], "x" * 9000, "ab" * 300, "ab" * 25, "ab" * 24]
    dice.shuffle(texts)
    rows = {r.doc_id // 10: r for r in repeated_passages.remove_repeats(documents(spark, texts), bucket_rows=bucket_rows).collect()}
    expected = by_hand(texts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert bytes(rows[i].kept) == expected[i], (i, text)
        assert rows[i].n_bytes == len((text or "").encode())
        assert sum(s.end - s.start for s in rows[i].spans) == rows[i].n_bytes - len(expected[i])


def test_multikey_order_sorts_like_bytes():
    rows = np.random.default_rng(1).integers(0, 2, (3000, 21), np.uint8)
    order = repeated_passages.multikey_order(rows)
    assert [bytes(rows[i]) for i in order] == sorted(map(bytes, rows))


def test_empty_table(spark):
    assert repeated_passages.remove_repeats(documents(spark, [])).count() == 0
