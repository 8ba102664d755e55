import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from socialpulse.llm import token_alignment
from tests.llm.helpers import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def groups_of(text, a, b):
    """Groups of one text, token by token; None if it has none."""
    if not text:
        return None
    table = token_alignment._byte_level(a), token_alignment._pieces(b)
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    if any(b"".join(t[i] for i in own) != (" " + text).encode() for t, own in zip(table, ids)):
        return None
    groups, left, right = [], [], []
    (i, at_a), (j, at_b) = (0, 0), (0, 0)
    while i < len(ids[0]) or j < len(ids[1]):
        if at_a <= at_b:
            left.append(ids[0][i])
            at_a += len(table[0][ids[0][i]])
            i += 1
        else:
            right.append(ids[1][j])
            at_b += len(table[1][ids[1][j]])
            j += 1
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.mark.parametrize("held", [token_alignment.HELD_PAIRS, 40])
def test_groups_and_counts_equal_brute_force(spark, files, held):
    dice = random.Random(11)
    letters = "ab'st é   \n\t1.　漢—“"
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 5000]
    texts += ["a▁b", "<s> x <|endoftext|> y</s>", "x  y\xa0 z　 q", "tail  ", " lead", "a ́b"]
    texts += ["".join(dice.choices(letters, k=dice.randrange(50))) for _ in range(200)]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    wanted = [groups_of(t, a, b) or [] for t in texts]
    links = [Counter((x, y) for left, right in g for x in left for y in right) for g in wanted]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))

    aligned = token_alignment.align_texts(documents(spark, texts), *files).checkpoint()
    pairs = token_alignment.pair_counts(aligned, token_alignment.same_bytes(*files)).checkpoint()
    assert {(r.a, r.b): r.documents for r in pairs.collect()} == counts
    rows = {r.doc_id: r for r in token_alignment.link_counts(aligned, pairs, held).collect()}
    assert len(rows) == len(texts)
    for i, (groups, own) in enumerate(zip(wanted, links)):
        row = rows[10 * i]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert row.groups == text, repr(texts[i])
        assert (row.n_a, row.n_b) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups))
        assert (row.n_groups, row.n_links) == (len(groups), own.total())
        assert row.n_best == sum(n for pair, n in own.items() if counts[pair] == best[pair[0]])
        assert row.count_sum == sum(n * counts[pair] for pair, n in own.items())


def test_long_text_without_spaces(spark, files):
    row = token_alignment.align_texts(documents(spark, ["x" * 70000 + "漢字" * 5000]), *files).first()
    assert row.n_groups > 0 and row.n_links == sum(row.times)


def test_empty_table(spark, files):
    aligned = token_alignment.align_texts(documents(spark, []), *files).checkpoint()
    pairs = token_alignment.pair_counts(aligned, token_alignment.same_bytes(*files)).checkpoint()
    assert token_alignment.link_counts(aligned, pairs).count() == 0
