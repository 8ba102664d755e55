"""Property tests against row-at-a-time models of the rules, on generated rows."""

from __future__ import annotations

import datetime
import random

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from socialpulse.config import DAY, HOUR, WEEK
from socialpulse.operators import dedup, lateness, selection, threads

SCHEMA = "seq long, ts timestamp, following_user long, followed_user long, local_hour int"
BASE = datetime.datetime(2010, 2, 3, 22, 0)
FAST = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def model_dedup(rows):
    """The reciprocal rule, one row at a time in seq order (stable for copies)."""
    first, loops_done, kept, reasons = {}, set(), [], []
    for r in sorted(rows, key=lambda r: r[0]):
        a, b = r[2], r[3]
        pair = (min(a, b), max(a, b))
        if pair not in first:
            first[pair] = (a, b)
            kept.append(r)
            reasons.append((r[0], a, b, True, "first"))
            if a == b:
                loops_done.add(pair)
        elif a == b:
            reasons.append((r[0], a, b, False, "self_loop_repeat"))
        elif first[pair][0] == a:
            kept.append(r)
            reasons.append((r[0], a, b, True, "same_direction"))
        else:
            reasons.append((r[0], a, b, False, "reverse"))
    return kept, reasons


@st.composite
def friendship_rows(draw):
    n = draw(st.integers(1, 40))
    rows = []
    for seq in range(1, n + 1):
        a, b = draw(st.integers(1, 5)), draw(st.integers(1, 5))
        ts = BASE + datetime.timedelta(minutes=draw(st.integers(0, 60 * 24 * 9)))
        row = (seq * 10, ts, a, b, ts.hour)
        rows.append(row)
        if draw(st.booleans()) and draw(st.booleans()):
            rows.append(row)  # identical copy
    random.Random(n).shuffle(rows)
    return rows


@FAST
@given(friendship_rows())
def test_dedup_matches_model(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    kept, reasons = model_dedup(rows)
    got = sorted(tuple(r) for r in dedup.dedup_reciprocal(df).collect())
    assert got == sorted(kept)
    audit = sorted(tuple(r) for r in dedup.dedup_audit(df).select(
        "seq", "following_user", "followed_user", "kept", "reason").collect())
    assert audit == sorted(reasons)


@FAST
@given(friendship_rows(), st.floats(0, 1))
def test_incremental_filter_equals_one_pass(spark, rows, split_at):
    df = spark.createDataFrame(rows, SCHEMA)
    seqs = sorted({r[0] for r in rows})
    split = seqs[int(split_at * (len(seqs) - 1))]
    state = dedup.pair_state(df.where(F.col("seq") <= split))
    kept2, merged = dedup.filter_against_state(df.where(F.col("seq") > split), state)
    full_kept, _ = model_dedup(rows)
    assert sorted(tuple(r) for r in kept2.collect()) == sorted(r for r in full_kept if r[0] > split)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(
        tuple(r) for r in dedup.pair_state(df).collect())


def model_late(rows, size_s):
    out = {}
    for r in rows:
        earlier = [x[1] for x in rows if x[0] < r[0]]
        if not earlier:
            out[r[0]] = False
            continue
        epoch = (r[1] - datetime.datetime(1970, 1, 1)).total_seconds()
        end = datetime.datetime(1970, 1, 1) + datetime.timedelta(
            seconds=(int(epoch // size_s) + 1) * size_s)
        out[r[0]] = end - datetime.timedelta(milliseconds=1) <= max(earlier)
    return out


@FAST
@given(friendship_rows())
def test_late_flags_match_running_max(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).select("seq", "ts")
    got = {r["seq"]: (r["late_hour"], r["late_day"], r["late_week"])
           for r in lateness.late_row_audit(df, "x").collect()}
    want = {s: (model_late(rows, 3600)[s], model_late(rows, 86400)[s], model_late(rows, 604800)[s])
            for s in {r[0] for r in rows}}
    assert got == want


def test_late_flag_at_last_millisecond(spark):
    rows = [(1, datetime.datetime(2010, 2, 3, 10, 59, 59, 999000), 1, 2, 10),
            (2, datetime.datetime(2010, 2, 3, 10, 30), 1, 2, 10),
            (3, datetime.datetime(2010, 2, 3, 10, 59, 59, 998000), 1, 2, 10)]
    df = spark.createDataFrame(rows, SCHEMA).select("seq", "ts")
    got = {r["seq"]: r["late_hour"] for r in lateness.late_row_audit(df, "x").collect()}
    assert got == {1: False, 2: True, 3: True}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-10**15, 10**15), min_size=1, max_size=300), st.floats(0, 1))
def test_kth_smallest(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    k = 1 + int(q * (len(values) - 1))
    assert selection.kth_smallest(df, "v", k, buckets=8) == sorted(values)[k - 1]


def model_roots(nodes):
    out = {}
    for cid in nodes:
        seen, cur, depth = set(), cid, 0
        root = None
        while True:
            post, parent = nodes[cur]
            if post is not None:
                root = post
                break
            if parent is None or parent not in nodes or parent in seen:
                break
            seen.add(cur)
            cur, depth = parent, depth + 1
        out[cid] = (root, depth if root is not None else None)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000))
def test_thread_roots_match_chain_walk(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for cid in range(1, 40):
        post = rnd.choice([None, None, 900 + cid])
        parent = rnd.choice([None, rnd.randint(1, 45), rnd.randint(1, cid)])
        rows.append((cid, cid, post, parent))
        if rnd.random() < 0.1:  # a replay with other parents, arriving later
            rows.append((1000 + cid, cid, None, rnd.randint(1, 45)))
    first = {}
    for seq, cid, post, parent in sorted(rows):
        first.setdefault(cid, (post, parent))
    df = spark.createDataFrame(rows, "seq long, comment_id long, post_commented long, comment_replied long")
    got = {r["comment_id"]: (r["root_post"], r["depth"]) for r in threads.thread_roots(df).collect()}
    assert got == model_roots(first)


def test_thread_roots_long_chain_and_loop(spark):
    chain = [(i, i, None, i - 1) for i in range(2, 70)] + [(1, 1, 5, None)]
    loop = [(100, 100, None, 101), (101, 101, None, 100), (102, 102, None, 100)]
    df = spark.createDataFrame(chain + loop, "seq long, comment_id long, post_commented long, comment_replied long")
    got = {r["comment_id"]: (r["root_post"], r["depth"]) for r in threads.thread_roots(df).collect()}
    assert got[69] == (5, 68) and got[1] == (5, 0)
    assert got[100] == got[101] == got[102] == (None, None)


def model_merged_late(events):
    """events: (source, seq, ts); late when every source's running max reached the hour's end."""
    out = {}
    for src, seq, ts in events:
        epoch = (ts - datetime.datetime(1970, 1, 1)).total_seconds()
        end = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=(int(epoch // 3600) + 1) * 3600)
        marks = []
        for s in {e[0] for e in events}:
            earlier = [e[2] for e in events if e[0] == s and e[1] < seq]
            marks.append(max(earlier) if earlier else None)
        late = all(m is not None for m in marks) and end - datetime.timedelta(milliseconds=1) <= min(marks)
        out[(src, seq)] = late
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000))
def test_merged_watermark_drop_matches_model(spark, seed):
    rnd = random.Random(seed)
    events = []
    for seq in range(1, 60):
        src = rnd.choice(["a", "b", "c"])
        ts = BASE + datetime.timedelta(minutes=rnd.randint(0, 600))
        events.append((src, seq, ts))
    frames = {s: spark.createDataFrame([(q, t) for src, q, t in events if src == s] or [(10**9, BASE)],
                                       "seq long, ts timestamp") for s in "abc"}
    # A source with no generated rows gets one far-late placeholder so all three exist.
    events += [(s, 10**9, BASE) for s in "abc" if not any(e[0] == s for e in events)]
    cutoffs = lateness.merged_window_cutoffs(frames, HOUR)
    kept = set()
    for s, df in frames.items():
        kept |= {(s, r["seq"]) for r in lateness.drop_late(df, HOUR, cutoffs).collect()}
    model = model_merged_late(events)
    assert kept == {k for k, late in model.items() if not late}


def test_replays_tell_moved_parents_apart(spark):
    """Made-up comment deliveries: copies, an exact replay and a replay whose parent moved."""
    from socialpulse.operators import replays

    t = datetime.datetime(2010, 2, 4, 10, 0)
    rows = [
        (1, t, 7, 1, "hi", "Ann", 5, None),
        (1, t, 7, 1, "hi", "Ann", 5, None),  # copy, not a replay
        (2, t, 7, 1, "hi", "Ann", 5, None),  # exact replay
        (3, t, 7, 1, "hi", "Ann", None, 5),  # parent moved from reply to post
    ]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, comment_id long, user_id long, "
                                     "comment string, user_name string, comment_replied long, "
                                     "post_commented long")
    out = replays.replay_counts(df, "comment_id", ["user_id", "comment", "user_name",
                                                   "comment_replied", "post_commented"]).collect()
    assert [(r["replays_exact"], r["replays_changed"]) for r in out] == [(1, 1)]
