import random
import re

from pyspark.sql import functions as F

from socialpulse.llm import secret_scan, spans
from tests.llm.helpers import ODD_TEXTS, documents

SHAPES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", "AKIA[A-Z0-9]+"),
    ("hex", "[0-9a-f]+"),
)
FITS = {
    "assign": lambda m: len(m[1]) >= 8,
    "access": lambda m: len(m[0]) >= 16,
    "hex": lambda m: len(m[0]) >= 32,
}


def by_hand(text):
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, shape) in enumerate(SHAPES)
        for m in re.finditer(shape, text or "")
        if FITS[kind](m)
    ]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))


def made_up_secrets():
    """Credentials invented for this test; none of them opens anything."""
    dice = random.Random(1)
    key = lambda letters, n: "".join(dice.choices(letters, k=n))
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    return [
        f"é👩 PassWord= '{key('0123456789abcdef', 40)}' and AKIA{key('ABCDEFGH2345', 16)} end",
        "token=secret:12345678 password: token=abc api_key='x' APIKEY==12345678",
        "AKIAAKIA1234 AKIAABCDEFGHIJKL" + "f" * 31 + " " + "0" * 32,
        *[f"the value {key(base64, 44)} is here" for _ in range(30)],
    ]


def test_known_shapes_equal_a_search_by_hand(spark):
    texts = ODD_TEXTS + made_up_secrets()
    found = secret_scan.find_secrets(documents(spark, texts))
    rows = {r.doc_id: r.base for r in found.select("doc_id", spans.spans_text(F.col("base")).alias("base")).collect()}
    for i, text in enumerate(texts):
        assert rows[10 * i] == by_hand(text), text


def test_random_strings_are_found_and_words_are_not(spark):
    plain = ["aVeryLongIdentifierNameNumber" + str(i) + "OfTheModule" for i in range(200)]
    texts = made_up_secrets()[3:] + plain
    found = secret_scan.find_secrets(documents(spark, texts))
    marked = {r.doc_id // 10 for r in found.where(F.exists("spans", lambda s: s["kind"] == "random")).collect()}
    assert len(marked & set(range(30))) >= 25
    assert not marked - set(range(30))


def test_random_keys_of_letters_only_are_found(spark):
    dice = random.Random(2)  # made-up keys
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["".join(dice.choices(letters, k=44)) for _ in range(30)]
    plain = ["anOrdinaryNameOfAFunctionThatDoesSomething" + "Else" * (i % 3) for i in range(60)]
    found = secret_scan.find_secrets(documents(spark, keys + plain))
    marked = {r.doc_id // 10 for r in found.where(F.size("spans") > 0).collect()}
    assert len(marked & set(range(30))) >= 25
    assert not marked - set(range(30))


def test_spans_are_replaced(spark):
    found = secret_scan.find_secrets(documents(spark, ["a password=12345678 b"]))
    clean = found.select(spans.replace_spans(F.lit("a password=12345678 b"), F.col("spans"))).first()[0]
    assert clean == "a [assign] b"


def test_empty_table(spark):
    assert secret_scan.find_secrets(documents(spark, [])).count() == 0
