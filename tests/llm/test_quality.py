import re
from collections import Counter

from socialpulse.llm import quality
from tests.llm.helpers import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_equal_a_count_by_hand(spark):
    texts = ODD_TEXTS + ["a b c a b c a\na\n a\na\n#* |", "a a a a", "a a a", "x\r\nx\r\ny\nx\r", "é é é"]
    rows = {r.doc_id: r for r in quality.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[10 * i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_limits_follow_the_source(spark):
    """A source full of symbols tolerates them; in plain prose they stand out."""
    prose = lambda i: " ".join(f"word{i}x{k}" for k in range(80))
    marked = lambda i: " ".join(f"w{i}{k}" if k % 2 else "|||" for k in range(80))
    rows = [(i, prose(i), "en", "prose") for i in range(300)]
    rows += [(1000 + i, marked(i), "en", "code") for i in range(300)] + [(5000, marked(9), "en", "prose")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = [r.doc_id for r in quality.judge_quality(frame).where("not kept").collect()]
    assert dropped == [5000]


def test_small_sources_are_judged_by_their_own_texts(spark):
    """Sources of any size keep what is usual there; a lone odd text does not set its own rule."""
    text = lambda i, every: " ".join("|||" if k % every == 0 else f"word{i}x{k}" for k in range(80))
    rows = [(i, text(i, 1000), "en", "prose") for i in range(1500)]
    sizes = {"few": 5, "some": 40, "many": 199}
    for name, n in sizes.items():
        rows += [(len(rows) + i, text(i, 2), "en", name) for i in range(n)]
    rows += [(len(rows), "||||||| " * 3 + text(1, 2).replace("word", "|||||||"), "en", "lone")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = [r.doc_id for r in quality.judge_quality(frame).where("not kept").collect()]
    assert dropped == [len(rows) - 1]


def test_empty_table(spark):
    assert quality.judge_quality(documents(spark, [])).count() == 0
