import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from socialpulse.llm import language_model
from socialpulse.llm.language_model import SYMBOLS
from tests.llm.helpers import ODD_TEXTS, documents


def tokens(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def grammar(dice, n):
    """Sentences in which each word nearly fixes the next."""
    word, text = 0, []
    for _ in range(n):
        word = (word * 3 + 1 + (dice.random() < 0.1)) % 40
        text.append(f"Word{word}")
    return " ".join(text)


@pytest.mark.parametrize("held", [0, 600, 300_000])
def test_base_scores_equal_counts_by_hand(spark, held):
    """Most words have no class of their own, and their counts may come from a join."""
    dice = random.Random(1)
    texts = ODD_TEXTS + [grammar(dice, 30) + f" rare{i % 9}" for i in range(60)]
    texts += [" ".join(f"once{i}" for i in range(1000)), "once7 twice7 never7 once999"]
    train = documents(spark, texts[5:])
    rows = {r.doc_id // 10: r for r in language_model.score_texts(documents(spark, texts), train, held).collect()}
    counts = Counter(t for text in texts[5:] for t in tokens(text))
    whole = sum(counts.values()) + len(counts) + 1
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(t in counts for t in own))
        assert rows[i].train_tokens == sum(counts.values())
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / whole) for t in own))


def test_held_out_texts_are_likelier_than_by_counts(spark):
    dice = random.Random(2)
    texts = [grammar(dice, 200) for _ in range(600)]
    train = documents(spark, texts[100:]).coalesce(3)
    scored = language_model.score_texts(documents(spark, texts[:100]), train).collect()
    gain = np.mean([(r.score - r.base_score) / r.n_tokens for r in scored])
    assert gain > 0.5  # decades a token; knowing the grammar gives about 1.4


def test_context_tells_words_of_one_class_apart(spark):
    """Pairs of equally long, equally frequent words, far more than have a class of their own."""
    dice = random.Random(3)
    pair = lambda i, k: f"left{i:04} right{k:04}"
    texts = [" ".join(pair(i, i) for i in dice.choices(range(1000), k=100)) for _ in range(1500)]
    asked = [pair(i, i) for i in range(600, 700)] + [pair(i, i + 1) for i in range(600, 700)]
    train = documents(spark, texts).coalesce(3)
    rows = {r.doc_id // 10: r.score for r in language_model.score_texts(documents(spark, asked), train).collect()}
    assert np.mean([rows[i] - rows[i + 100] for i in range(100)]) > 0.3


def test_scores_do_not_depend_on_which_counts_tasks_hold(spark):
    texts = [" ".join(f"w{i * j % 997}" for i in range(60)) for j in range(40)]
    train = documents(spark, texts).coalesce(1)
    runs = [language_model.score_texts(documents(spark, texts[:9]), train, n).orderBy("doc_id").collect() for n in (0, 99_999)]
    assert [r.score for r in runs[0]] == pytest.approx([r.score for r in runs[1]])


def test_probabilities_add_up_to_one():
    """Over all classes, over the symbols of a class, and over the words of a code."""
    dice = np.random.default_rng(4)
    names = pa.array([b"a", b"b"], pa.large_binary())
    known = language_model.Words(names, np.array([5, 3]), 2, 2, dice.integers(1, 9, (SYMBOLS, SYMBOLS)).astype(float))
    outer, inner = language_model.new_model(known.own)
    size = len(outer.target)
    line = np.stack([np.full(size, 1), np.full(size, 2)])
    asked = language_model.Asked(np.arange(size), line, np.zeros(size, int))
    shares = language_model.class_shares(known)[None]
    found = language_model.log_probabilities(outer, asked, shares)
    assert np.exp(found).sum() == pytest.approx(1, rel=1e-5)
    assert language_model.class_log_probabilities(outer, asked, shares) == pytest.approx(found, abs=1e-5)
    symbols = language_model.Asked(np.arange(SYMBOLS), np.full((3, SYMBOLS), 3), np.full(SYMBOLS, 7))
    assert np.exp(language_model.log_probabilities(inner, symbols, language_model.code_shares(known))).sum() == pytest.approx(1, rel=1e-5)


def test_code_totals_hold_every_other_word_and_one_unknown(spark):
    text = " ".join(f"w{i}" for i in range(2000)) + " w7" * 5
    known = language_model.known_words(language_model.word_counts(documents(spark, [text])), 1)
    others = 2000 - known.own
    assert known.own == 500 and known.codes.min() == 1
    assert known.codes.sum() == 2 * others + SYMBOLS**2  # each is seen once; all weigh one more


def test_empty_tables(spark):
    none = documents(spark, [])
    assert language_model.score_texts(none, none).count() == 0
    assert language_model.score_texts(documents(spark), none).count() == len(ODD_TEXTS)
