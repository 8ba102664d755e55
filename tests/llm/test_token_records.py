import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from socialpulse.llm import token_records
from socialpulse.llm.checksums import POLYNOMIAL, crc32c
from tests.llm.helpers import ODD_TEXTS, documents

TEXTS = ODD_TEXTS + ["Á ́b Σ ΟΔΟΣ. x\xa0y\x85z　漢", "<|endoftext|>x's it's!'s", "(a1)b2,c", "THE End"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_checksums_of_known_strings():
    """Values that the definition of CRC-32C lists for 32 bytes each."""
    data = bytes(32) + b"\xff" * 32 + bytes(range(32))
    found = crc32c(np.frombuffer(data, "<u4"), np.array([8, 8, 8]))
    assert found.tolist() == [0x8A9136AA, 0x62A8AB43, 0x46DD794E]
    assert (crc32c(np.frombuffer(data, "<u2"), np.array([16, 16, 16])) == found).all()


def test_checksums_of_short_strings():
    """Compared with one register that takes in bit after bit."""

    def slow(data):
        register = 0xFFFFFFFF
        for byte in data:
            register ^= byte
            for _ in range(8):
                register = register >> 1 ^ (POLYNOMIAL if register & 1 else 0)
        return register ^ 0xFFFFFFFF

    data = bytes(range(1, 41))
    counts = np.array([1, 2, 3, 5, 9])
    ends = 2 * np.cumsum(counts)
    found = crc32c(np.frombuffer(data, "<u2"), counts)
    assert found.tolist() == [slow(data[a:b]) for a, b in zip([0, *ends], ends)]


def test_round_trip(spark, vocabulary, tmp_path):
    folder, index = f"{tmp_path}/records", f"{tmp_path}/index"
    token_records.write_records(documents(spark, TEXTS).repartition(3), vocabulary, folder, index, end_id=2)
    rows = spark.read.parquet(index)
    read = token_records.with_starts(token_records.read_records(spark, folder, index), rows)
    library = Tokenizer.from_file(vocabulary)
    start = 0
    found = sorted(read.collect(), key=lambda r: r.doc_id)
    assert len(found) == len(TEXTS)
    for row, text in zip(found, TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, repr(text)
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_reads_any_records_in_any_order(spark, vocabulary, tmp_path):
    folder, index = f"{tmp_path}/records", f"{tmp_path}/index"
    token_records.write_records(documents(spark, TEXTS), vocabulary, folder, index, end_id=2)
    rows = spark.read.parquet(index)
    some = rows.where("doc_id in (70, 20, 130)").orderBy("n_tokens")
    whole = {r.doc_id: r.ids for r in token_records.read_records(spark, folder, rows).collect()}
    assert {r.doc_id: r.ids for r in token_records.read_records(spark, folder, some).collect()} == {
        k: whole[k] for k in (20, 70, 130)
    }


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_damage_is_noticed(id_bytes):
    ids, counts = np.arange(10, dtype=f"<u{id_bytes}"), np.array([4, 1, 5])
    data = bytearray(token_records.frame(ids, counts))
    assert (token_records.unframe(bytes(data), counts, id_bytes) == ids).all()
    data[14] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(data), counts, id_bytes)


def test_empty_table(spark, vocabulary, tmp_path):
    folder, index = f"{tmp_path}/records", f"{tmp_path}/index"
    token_records.write_records(documents(spark, []), vocabulary, folder, index, end_id=2)
    assert token_records.read_records(spark, folder, index).count() == 0
