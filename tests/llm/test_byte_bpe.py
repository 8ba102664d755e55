import base64
import os
import random

import pytest
import tiktoken

from socialpulse.llm import byte_bpe
from tests.llm.helpers import ODD_TEXTS, documents

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(rank_file):
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_offsets_and_round_trip(spark, rank_file, reference):
    dice = random.Random(5)
    letters = "abst'rvemld  \n\té1٣.,-_'’ 漢👩"
    texts = ODD_TEXTS + ["".join(dice.choices(letters, k=dice.randrange(60))) for _ in range(400)]
    encoded = byte_bpe.encode_texts(documents(spark, texts), rank_file)
    rows = {r.doc_id: r for r in byte_bpe.decode_ids(encoded, rank_file).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row, whole = rows[10 * i], (text or "").encode()
        assert row.ids == reference.encode_ordinary(text or ""), repr(text)
        assert row.decoded == whole
        ends = [*row.starts[1:], len(whole)]
        assert [whole[a:b] for a, b in zip(row.starts, ends)] == [
            reference.decode_single_token_bytes(t) for t in row.ids
        ]


def test_empty_table(spark, rank_file):
    assert byte_bpe.encode_texts(documents(spark, []), rank_file).count() == 0
