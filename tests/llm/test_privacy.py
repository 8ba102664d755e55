import random
import re

from socialpulse.llm import privacy
from tests.llm.helpers import ODD_TEXTS, documents

SHAPES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def fits(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, digits[::-1])))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_hand(text):
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, shape) in enumerate(SHAPES)
        for m in re.finditer(shape, text or "")
        if fits(kind, m[0])
    ]
    return sorted(found)


def test_values_equal_a_search_by_hand():
    """Random strings of the characters that the shapes are made of."""
    dice = random.Random(4)
    letters = "ab1234567890..@@+-- ()_é%"
    texts = ["".join(dice.choices(letters, k=dice.randrange(70))) for _ in range(6000)]
    texts += ["4111 1111-1111 1111 +1 (415) 555-0100, 10.0.0.255 1.2.3.4.5.6.7.8 a@b.c_d@e.f 0004.1.1.1"]
    for text in texts:
        assert [s[:4] for s in privacy.personal_spans(text)] == by_hand(text), text


def test_disclosing_names_are_found_everywhere(spark):
    """A made-up name that stands beside one made-up address in several texts."""
    dice = random.Random(6)
    draw = lambda n: " ".join(f"w{dice.randrange(400)}" for _ in range(n))
    texts = ODD_TEXTS + [f"é {draw(40)}" for _ in range(500)]
    texts += [f"{draw(9)} é Zanzibarov jo@example.org {draw(9)}" for _ in range(8)] + ["é, ZANZIBAROV!"]
    rows = {r.doc_id // 10: r for r in privacy.find_personal_data(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    marked = {(i, texts[i][s.start : s.end].lower()) for i, r in rows.items() for s in r.spans if s.order == 4}
    assert marked == {(i, "zanzibarov") for i, t in enumerate(texts) if "anzibarov" in (t or "").lower()}
    clean = {r.doc_id // 10: r.text for r in privacy.sanitised(documents(spark, texts)).collect()}
    assert clean[len(texts) - 1] in ("é, [general]!", "é, [removed]!")
    assert "[email]" in clean[len(texts) - 2] and clean[0] is None


def test_signatures_and_rare_names_disclose(spark):
    """Made-up people: one signs every text alike, one occurs in a single text."""
    dice = random.Random(7)
    draw = lambda n: " ".join(f"w{dice.randrange(40)}" for _ in range(n))
    texts = [draw(40) for _ in range(400)]
    texts += [f"{draw(30)} w1 w2 w3 w4 Quillfeather quill@example.org" for _ in range(60)]
    texts += [f"{draw(30)} w5 w6 w7 w8 Ostrovanka os@example.org w9 w10 w11 w12 w13 {draw(9)}"]
    rows = privacy.find_personal_data(documents(spark, texts)).collect()
    found = {(r.doc_id // 10, s.value, s.kind) for r in rows for s in r.spans if s.order == 4}
    signed = {(i, "quillfeather", "removed") for i in range(400, 460)}
    assert found == signed | {(460, "ostrovanka", "general")}


def test_empty_table(spark):
    assert privacy.find_personal_data(documents(spark, [])).count() == 0
