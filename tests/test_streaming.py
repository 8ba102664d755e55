"""Streaming jobs on small input files written by the tests (made-up events)."""

from __future__ import annotations

import datetime

import pandas as pd
from pyspark.sql import functions as F

from socialpulse import schemas
from socialpulse.config import DAY, HOUR
from socialpulse.streaming import jobs as S
from socialpulse.streaming import pipelines as P

D = datetime.datetime


def _write(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/chunk={i:05d}")


def _comment(seq, ts):
    return (seq, ts, seq, 1, "c", "u", None, 42)


def test_dedup_survives_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = D(2010, 2, 3, 9, 0)
    _write(spark, [(1, t, 1, 2, 9), (2, t, 3, 3, 9), (2, t, 3, 3, 9)], schemas.FRIENDSHIPS, src, 0)
    P.drain([S.start_dedup(spark, f"{src}/chunk=*", out, ck)])
    before = sorted((r["following_user"], r["followed_user"]) for r in spark.read.parquet(out).collect())
    assert before == [(1, 2), (3, 3)]
    _write(spark, [(3, t, 2, 1, 9), (4, t, 1, 2, 9), (5, t, 3, 3, 9)], schemas.FRIENDSHIPS, src, 1)
    P.drain([S.start_dedup(spark, f"{src}/chunk=*", out, ck)])
    after = sorted((r["seq"], r["following_user"], r["followed_user"])
                   for r in spark.read.parquet(out).collect())
    assert after == [(1, 1, 2), (2, 3, 3), (4, 1, 2)]


def test_late_rows_are_counted_over_batches_and_restarts(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")

    def run(*batches):
        for i, rows in batches:
            _write(spark, rows, schemas.COMMENTS, src, i)
        P.drain(S.start_late_events(spark, f"{src}/chunk=*", out, ck, HOUR, "0 seconds", 1, 2))
        found = S.read_late_events(spark, out).collect()
        return {r["window_start"]: (r["comments"], r["dropped"]) for r in found}

    ten, eleven = D(2010, 2, 4, 10), D(2010, 2, 4, 11)
    first = run((0, [_comment(1, ten), _comment(2, D(2010, 2, 4, 10, 11))]), (1, [_comment(3, eleven)]))
    assert first == {ten: (2, 0)}  # the 11:00 window is still open
    late = [_comment(i, D(2010, 2, 4, 10, 20)) for i in range(10, 35)]
    lost = [_comment(40, D(2010, 2, 4, 7))]  # its hour has no other comment
    second = run((2, late[:5] + lost), (3, late[5:] + [_comment(50, D(2010, 2, 4, 11, 2))]),
                 (4, [_comment(99, D(2010, 3, 1))]))
    assert second == {D(2010, 2, 4, 7): (0, 1), ten: (2, 25), eleven: (2, 0)}


def test_a_batch_is_computed_once(spark, tmp_path):
    """The finishing step reads its batch twice."""
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, [_comment(i, D(2010, 2, 4, 10)) for i in range(7)], schemas.COMMENTS, src, 0)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch[["seq"]]

    rows = P.read_stream(spark, f"{src}/chunk=*", schemas.COMMENTS).mapInPandas(count, "seq long")
    P.drain([P.write_each_batch(rows, lambda b: b.union(b.where("seq > 2")), out, ck)])
    assert spark.read.parquet(out).count() == 11 and seen.value == 7


def test_stream_day_histograms_equal_batch(spark, tmp_path):
    from socialpulse.operators import dedup, friendships as fr

    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = []
    for i in range(60):
        ts = D(2010, 2, 1) + datetime.timedelta(hours=3 * i)
        rows.append((i + 1, ts, i % 5, (i * 7) % 5, ts.hour))
    for i in range(0, 60, 20):
        _write(spark, rows[i:i + 20], schemas.FRIENDSHIPS, src, i)
    _write(spark, [(1000, D(2011, 1, 1), -1, -2, 0)], schemas.FRIENDSHIPS, src, 999)
    P.drain([S.start_friendship_histograms(spark, f"{src}/chunk=*", out, ck, DAY, "7 days")])
    got = S.read_batches(spark, out)
    want = fr.histogram(dedup.dedup_reciprocal(spark.createDataFrame(rows, schemas.FRIENDSHIPS)), DAY)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_many_pairs_share_one_state_row(spark, tmp_path):
    """A Python call for each of the pairs would take far longer than the filter itself."""
    from socialpulse.operators import dedup

    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = D(2010, 2, 3, 9)
    # Pairs both ways, repeats of both directions and self-loops, spread over all batches.
    rows = [(i, t, i * 7 % 61, i * i % 53, 9) for i in range(6000)]
    for i in range(3):
        _write(spark, rows[2000 * i:2000 * i + 2000][::-1], schemas.FRIENDSHIPS, src, i)
    query = S.start_dedup(spark, f"{src}/chunk=*", out, ck, 1, 2)
    query.processAllAvailable()
    state = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    query.stop()
    frame = spark.createDataFrame(rows, schemas.FRIENDSHIPS)
    want = dedup.dedup_reciprocal(frame)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, want.collect()))
    assert state <= P.PAIR_GROUPS < dedup.pair_state(frame).count()


def test_pair_state_is_two_packed_arrays():
    """A list of ids in the state would be turned into objects one by one in every batch."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def rows(*edges):
        frame = pd.DataFrame(edges, columns=["seq", "following_user", "followed_user"])
        users = frame[["following_user", "followed_user"]]
        return frame.assign(ts=D(2010, 2, 3), local_hour=9, user_lo=users.min(axis=1), user_hi=users.max(axis=1))

    def kept(state, *chunks):
        return [seq for out in P._filter_pairs((0,), iter(chunks), state) for seq in out["seq"]]

    state = State()
    assert kept(state, rows((3, 2, 1), (4, 5, 5)), rows((2, 1, 2), (1, 5, 5), (5, 1, 2))) == [1, 2, 5]
    assert [len(ids) for ids in state.get] == [16, 16]  # two pairs, 8 bytes an id
    assert kept(state, rows((6, 2, 1), (7, 1, 2), (8, 5, 5), (9, 7, 1))) == [7, 9]
