"""The command-line runner."""

from __future__ import annotations

import os

from socialpulse.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) >= 50
    assert all(line.split(": ", 1)[1] for line in listed)


def test_runs_a_job_and_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "postrank_day")
    assert main(["postrank_day", os.path.join(data_dir, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["window_start", "first_ts", "rank", "post_id", "comments"]
    assert written.count() > 0
