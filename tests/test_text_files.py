"""Line numbers and line ends of text logs, read at once and as files arrive."""

from __future__ import annotations

import pytest

from socialpulse.sources import textfiles
from socialpulse.streaming import jobs as S
from socialpulse.streaming.pipelines import drain

GOOD = "2010-02-04T10:00:00.000Z|1|{}"
FILES = [
    "".join(GOOD.format(i) + ("\r\n" if i % 3 else "\n") for i in range(1, 400)),
    "\n\r\nnot a line\r" + "\n" + GOOD.format(400),  # no last line feed
    "",
    GOOD.format(401) + "\r\r\n" + GOOD.format(402) + "\r",  # this carriage return is text
    GOOD.format(403) + "\n",
]


def expected():
    """(position, followed user) of good lines and positions of bad ones."""
    lines = []
    for text in FILES:
        parts = text.split("\n")
        ended, rest = parts[:-1], parts[-1]
        lines += [p.removesuffix("\r") for p in ended] + ([rest] if rest else [])
    good = [(i + 1, int(v.split("|")[2])) for i, v in enumerate(lines) if v.startswith("2010") and not v.endswith("\r")]
    bad = [i + 1 for i, v in enumerate(lines) if not v.startswith("2010") or v.endswith("\r")]
    return good, bad


def found(spark, out):
    good = textfiles.read_typed(spark, out, "friendships").select("line_no", "followed_user").collect()
    bad = textfiles.read_typed(spark, out, "friendships", "bad").select("line_no").collect()
    return sorted(map(tuple, good)), sorted(r[0] for r in bad)


@pytest.mark.parametrize("block", ["128m", "1k"])
def test_positions_run_across_files_and_blocks(spark, tmp_path, block):
    folder = tmp_path / "log"
    folder.mkdir()
    for i, text in enumerate(FILES):
        (folder / f"part-{i}.log").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        textfiles.ingest_text_files(spark, {"friendships": str(folder)}, f"{tmp_path}/out")
        assert found(spark, f"{tmp_path}/out") == expected()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_arriving_files_continue_the_numbers(spark, tmp_path):
    folder = tmp_path / "log"
    folder.mkdir()

    def run():
        drain(S.start_ingest_text_files(spark, {"friendships": str(folder)}, f"{tmp_path}/out", f"{tmp_path}/ck"))

    for i, text in enumerate(FILES):
        (folder / f"part-{i}.log").write_bytes(text.encode())
        if i % 2:
            run()  # each run is a restart
    run()
    assert found(spark, f"{tmp_path}/out") == expected()
