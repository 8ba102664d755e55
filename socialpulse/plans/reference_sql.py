"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a plain, row-at-a-time formulation over views named after the
input tables (friendships, posts, comments, ...). Tests run them on DuckDB and
compare with the Spark jobs, which use different plans (aggregates and joins
instead of per-pair window functions). Times are TIMESTAMPTZ; windows are
computed from epoch milliseconds so that they are aligned to 1970-01-01 UTC.
"""

# Window start of `ts` for a size given in milliseconds.
_HOUR_MS = 3_600_000
_DAY_MS = 86_400_000
_WEEK_MS = 604_800_000


def _ws(expr: str, size_ms: int) -> str:
    return f"to_timestamp((epoch_ms({expr}) // {size_ms}) * {size_ms // 1000})"


# Kept friendships: per unordered pair in seq order, the first row, plus
# later non-loop rows in the first row's direction.
_KEPT = f"""
pairs AS (
  SELECT *, least(following_user, followed_user) AS lo,
         greatest(following_user, followed_user) AS hi
  FROM friendships),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY lo, hi ORDER BY seq) AS rn,
         first_value(following_user) OVER (PARTITION BY lo, hi ORDER BY seq) AS first_following
  FROM pairs),
kept AS (
  SELECT seq, ts, following_user, followed_user, local_hour FROM ordered
  WHERE rn = 1 OR (following_user <> followed_user AND following_user = first_following))
"""

DEDUP_RECIPROCAL_FRIENDSHIPS_SQL = f"WITH {_KEPT} SELECT * FROM kept"


def _histogram(size_ms: int) -> str:
    return f"""WITH {_KEPT},
w AS (SELECT *, {_ws('ts', size_ms)} AS window_start FROM kept),
firsts AS (SELECT window_start, arg_min(ts, seq) AS first_ts FROM w GROUP BY window_start)
SELECT w.window_start, firsts.first_ts,
       'count_h' || lpad(CAST(local_hour AS VARCHAR), 2, '0') AS hour_label,
       CAST(count(*) AS BIGINT) AS friendships
FROM w JOIN firsts USING (window_start)
GROUP BY w.window_start, firsts.first_ts, local_hour"""


FRIENDSHIPS_HOUR_SQL = _histogram(_HOUR_MS)
FRIENDSHIPS_DAY_SQL = _histogram(_DAY_MS)


def _week_histogram(as_coded: bool) -> str:
    value = (
        "1 + sum(n) - arg_min(n, day_start)" if as_coded else "sum(n)"
    )
    return f"""WITH {_KEPT},
d AS (SELECT *, {_ws('ts', _DAY_MS)} AS day_start FROM kept),
day_first AS (SELECT day_start, arg_min(ts, seq) AS day_first_ts FROM d GROUP BY day_start),
days AS (SELECT day_start, local_hour, count(*) AS n FROM d GROUP BY day_start, local_hour),
week_first AS (
  SELECT {_ws('day_start', _WEEK_MS)} AS window_start, arg_min(day_first_ts, day_start) AS first_ts
  FROM day_first GROUP BY 1)
SELECT {_ws('day_start', _WEEK_MS)} AS window_start, week_first.first_ts,
       'count_h' || lpad(CAST(local_hour AS VARCHAR), 2, '0') AS hour_label,
       CAST({value} AS BIGINT) AS friendships
FROM days JOIN week_first ON {_ws('day_start', _WEEK_MS)} = week_first.window_start
GROUP BY 1, 2, local_hour"""


FRIENDSHIPS_WEEK_SQL = _week_histogram(False)
FRIENDSHIPS_WEEK_AS_CODED_SQL = _week_histogram(True)

FRIENDSHIPS_ALL_TIME_SQL = f"""WITH {_KEPT}
SELECT 'count_h' || lpad(CAST(local_hour AS VARCHAR), 2, '0') AS hour_label,
       CAST(count(*) AS BIGINT) AS friendships
FROM kept GROUP BY local_hour"""

FRIENDSHIP_INTERACTIONS_SQL = f"""WITH {_KEPT}
SELECT following_user AS user_id, CAST(1 AS INTEGER) AS points, ts, seq FROM kept"""

USER_FRIENDSHIP_COUNTS_SQL = f"""WITH {_KEPT}
SELECT {_ws('ts', _HOUR_MS)} AS window_start, following_user AS user_id,
       CAST(count(*) AS BIGINT) AS friendships, arg_min(ts, seq) AS first_ts
FROM kept GROUP BY 1, 2"""

DIRECT_COMMENTS_SQL = "SELECT * FROM comments WHERE post_commented IS NOT NULL"

POST_COMMENT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS window_size, {_ws('ts', ms)} AS window_start,
       post_commented AS post_id, CAST(count(*) AS BIGINT) AS comments, min(ts) AS first_ts
FROM comments WHERE post_commented IS NOT NULL GROUP BY 2, 3"""
    for label, ms in (("1 hour", _HOUR_MS), ("1 day", _DAY_MS), ("7 days", _WEEK_MS))
)


def _postrank(size_ms: int, extra_filter: str = "", pre: str = "") -> str:
    return f"""WITH {pre}
direct AS (SELECT *, {_ws('ts', size_ms)} AS window_start FROM comments
           WHERE post_commented IS NOT NULL {extra_filter}),
counts AS (SELECT window_start, post_commented AS post_id, count(*) AS comments
           FROM direct GROUP BY 1, 2),
firsts AS (SELECT window_start, min(ts) AS first_ts FROM direct GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start
             ORDER BY comments DESC, CAST(post_id AS VARCHAR)) AS rank FROM counts)
SELECT r.window_start, f.first_ts, CAST(r.rank AS INTEGER) AS rank, r.post_id,
       CAST(r.comments AS BIGINT) AS comments
FROM ranked r JOIN firsts f USING (window_start) WHERE r.rank <= 10"""


POSTRANK_HOUR_SQL = _postrank(_HOUR_MS)
POSTRANK_DAY_SQL = _postrank(_DAY_MS)
POSTRANK_WEEK_SQL = _postrank(_WEEK_MS)

_HOURLY = f"""{_KEPT},
acts AS (
  SELECT following_user AS user_id, ts, seq AS fseq, 0 AS kind FROM kept
  UNION ALL SELECT user_id, ts, NULL, 1 FROM posts
  UNION ALL SELECT user_id, ts, NULL, 2 FROM comments),
facts AS (
  SELECT {_ws('ts', _HOUR_MS)} AS window_start, user_id,
         count(*) FILTER (WHERE kind = 0) AS friendships,
         count(*) FILTER (WHERE kind = 1) AS posts,
         count(*) FILTER (WHERE kind = 2) AS comments,
         arg_min(ts, fseq) FILTER (WHERE kind = 0) AS f_first,
         min(ts) FILTER (WHERE kind <> 0) AS c_first
  FROM acts GROUP BY 1, 2),
hourly AS (
  SELECT window_start, user_id, CAST(friendships + posts + comments AS BIGINT) AS score,
         CASE WHEN f_first IS NULL THEN c_first WHEN c_first IS NULL THEN f_first
              ELSE least(f_first, c_first) END AS first_ts
  FROM facts)
"""

USER_SCORES_HOUR_SQL = f"WITH {_HOURLY} SELECT * FROM hourly"

USER_ACTIVITY_BREAKDOWN_HOUR_SQL = f"""WITH {_HOURLY}
SELECT window_start, user_id, CAST(friendships AS BIGINT) AS friendships,
       CAST(posts AS BIGINT) AS posts, CAST(comments AS BIGINT) AS comments FROM facts"""

USER_CONTENT_COUNTS_SQL = f"""WITH acts AS (
  SELECT user_id, ts FROM posts UNION ALL SELECT user_id, ts FROM comments)
SELECT {_ws('ts', _HOUR_MS)} AS window_start, user_id, CAST(count(*) AS BIGINT) AS content,
       min(ts) AS first_ts FROM acts GROUP BY 1, 2"""


def _rolled(size_ms: int, as_coded: bool) -> str:
    value = "arg_min(score, window_start) + count(*) - 1" if as_coded else "sum(score)"
    return f"""{_HOURLY},
rolled AS (
  SELECT {_ws('window_start', size_ms)} AS window_start, user_id,
         CAST({value} AS BIGINT) AS score, min(first_ts) AS first_ts
  FROM hourly GROUP BY 1, 2)
"""


USER_SCORES_DAY_SQL = f"WITH {_rolled(_DAY_MS, False)} SELECT * FROM rolled"
USER_SCORES_DAY_AS_CODED_SQL = f"WITH {_rolled(_DAY_MS, True)} SELECT * FROM rolled"
USER_SCORES_WEEK_SQL = f"WITH {_rolled(_WEEK_MS, False)} SELECT * FROM rolled"
USER_SCORES_WEEK_AS_CODED_SQL = f"WITH {_rolled(_WEEK_MS, True)} SELECT * FROM rolled"


def _userrank(scores_cte: str, table: str) -> str:
    return f"""WITH {scores_cte},
firsts AS (SELECT window_start, min(first_ts) AS first_ts FROM {table} GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start
             ORDER BY score DESC, CAST(user_id AS VARCHAR)) AS rank FROM {table})
SELECT r.window_start, f.first_ts, CAST(r.rank AS INTEGER) AS rank, r.user_id, r.score
FROM ranked r JOIN firsts f USING (window_start) WHERE r.rank <= 10"""


USERRANK_HOUR_SQL = _userrank(_HOURLY, "hourly")
USERRANK_DAY_SQL = _userrank(_rolled(_DAY_MS, False), "rolled")
USERRANK_DAY_AS_CODED_SQL = _userrank(_rolled(_DAY_MS, True), "rolled")
USERRANK_WEEK_SQL = _userrank(_rolled(_WEEK_MS, False), "rolled")
USERRANK_WEEK_AS_CODED_SQL = _userrank(_rolled(_WEEK_MS, True), "rolled")

DAILY_ACTIVITY_SUMMARY_SQL = f"""WITH {_KEPT},
acts AS (
  SELECT following_user AS user_id, ts, 0 AS kind, false AS direct FROM kept
  UNION ALL SELECT user_id, ts, 1, false FROM posts
  UNION ALL SELECT user_id, ts, 2, post_commented IS NOT NULL FROM comments)
SELECT {_ws('ts', _DAY_MS)} AS window_start,
       CAST(count(*) FILTER (WHERE kind = 0) AS BIGINT) AS kept_friendships,
       CAST(count(*) FILTER (WHERE kind = 1) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE kind = 2) AS BIGINT) AS comments,
       CAST(count(*) FILTER (WHERE direct) AS BIGINT) AS direct_comments,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM acts GROUP BY 1"""

# Audit: the same ordering as _KEPT, with a reason per row.
_AUDIT = f"""{_KEPT},
audit AS (
  SELECT seq, ts, following_user, followed_user,
         CASE WHEN rn = 1 THEN 'first'
              WHEN following_user = followed_user THEN 'self_loop_repeat'
              WHEN following_user = first_following THEN 'same_direction'
              ELSE 'reverse' END AS reason
  FROM ordered)
"""

DEDUP_AUDIT_SQL = f"""WITH {_AUDIT}
SELECT seq, following_user, followed_user, reason IN ('first', 'same_direction') AS kept, reason
FROM audit"""

RECIPROCITY_DAILY_STATS_SQL = f"""WITH {_AUDIT}
SELECT {_ws('ts', _DAY_MS)} AS window_start, CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE reason IN ('first', 'same_direction')) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE reason = 'reverse') AS BIGINT) AS reverse_dropped,
       CAST(count(*) FILTER (WHERE reason = 'self_loop_repeat') AS BIGINT) AS self_loop_dropped
FROM audit GROUP BY 1"""

DEDUP_PAIR_STATE_SQL = f"""WITH {_AUDIT}, p AS (
  SELECT least(following_user, followed_user) AS user_lo,
         greatest(following_user, followed_user) AS user_hi, * FROM audit)
SELECT user_lo, user_hi, arg_min(following_user, seq) AS first_following,
       arg_min(followed_user, seq) AS first_followed, min(seq) AS first_seq,
       arg_min(ts, seq) AS first_ts,
       CAST(count(*) FILTER (WHERE reason IN ('first', 'same_direction')) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE reason NOT IN ('first', 'same_direction')) AS BIGINT)
         AS dropped_rows
FROM p GROUP BY 1, 2"""


def _we(expr: str, size_ms: int) -> str:
    """Window end (exclusive) of `expr`."""
    return f"to_timestamp((epoch_ms({expr}) // {size_ms} + 1) * {size_ms // 1000})"


# Lateness: running maximum of ts over strictly smaller seq, per source.
_LATE = f"""{_KEPT},
src AS (
  SELECT 'comments' AS source, seq, ts FROM comments
  UNION ALL SELECT 'posts', seq, ts FROM posts
  UNION ALL SELECT 'friendships', seq, ts FROM kept),
marks AS (
  SELECT source, seq, ts, max(ts) OVER (PARTITION BY source ORDER BY seq
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM src),
late AS (
  SELECT DISTINCT source, seq, ts,
    coalesce({_we('ts', _HOUR_MS)} - INTERVAL 1 MILLISECOND <= m, false) AS late_hour,
    coalesce({_we('ts', _DAY_MS)} - INTERVAL 1 MILLISECOND <= m, false) AS late_day,
    coalesce({_we('ts', _WEEK_MS)} - INTERVAL 1 MILLISECOND <= m, false) AS late_week
  FROM marks)
"""

LATE_ROW_AUDIT_SQL = f"WITH {_LATE} SELECT * FROM late"


def _postrank_late(size_ms: int, flag: str) -> str:
    pre = f"""{_LATE},"""
    return _postrank(
        size_ms,
        extra_filter=f"AND seq NOT IN (SELECT seq FROM late WHERE source = 'comments' AND {flag})",
        pre=pre,
    )


POSTRANK_HOUR_LATE_DROPPED_SQL = _postrank_late(_HOUR_MS, "late_hour")
POSTRANK_DAY_LATE_DROPPED_SQL = _postrank_late(_DAY_MS, "late_day")

FRIENDSHIPS_HOUR_LATE_DROPPED_SQL = f"""WITH {_LATE},
kept2 AS (SELECT * FROM kept WHERE seq NOT IN (
  SELECT seq FROM late WHERE source = 'friendships' AND late_hour)),
w AS (SELECT *, {_ws('ts', _HOUR_MS)} AS window_start FROM kept2),
firsts AS (SELECT window_start, arg_min(ts, seq) AS first_ts FROM w GROUP BY window_start)
SELECT w.window_start, firsts.first_ts,
       'count_h' || lpad(CAST(local_hour AS VARCHAR), 2, '0') AS hour_label,
       CAST(count(*) AS BIGINT) AS friendships
FROM w JOIN firsts USING (window_start)
GROUP BY w.window_start, firsts.first_ts, local_hour"""

COMMENT_THREAD_ROOTS_SQL = """WITH RECURSIVE
nodes AS (
  SELECT comment_id, post_commented, comment_replied FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY seq) AS rn FROM comments)
  WHERE rn = 1),
walk(comment_id, root_post, depth) AS (
  SELECT comment_id, post_commented, 0 FROM nodes WHERE post_commented IS NOT NULL
  UNION ALL
  SELECT n.comment_id, w.root_post, w.depth + 1
  FROM nodes n JOIN walk w ON n.comment_replied = w.comment_id
  WHERE n.post_commented IS NULL)
SELECT n.comment_id, w.root_post, CAST(w.depth AS INTEGER) AS depth
FROM nodes n LEFT JOIN walk w USING (comment_id)"""

WINDOW_FIRST_EVENT_SQL = f"""WITH {_HOURLY},
fh AS (SELECT {_ws('ts', _HOUR_MS)} AS window_start, arg_min(ts, seq) AS first_ts
       FROM kept GROUP BY 1),
fd AS (SELECT {_ws('ts', _DAY_MS)} AS window_start, arg_min(ts, seq) AS first_ts
       FROM kept GROUP BY 1),
fw AS (SELECT {_ws('window_start', _WEEK_MS)} AS window_start,
              arg_min(first_ts, window_start) AS first_ts FROM fd GROUP BY 1),
dc AS (SELECT ts FROM comments WHERE post_commented IS NOT NULL)
SELECT 'friendships_hour' AS series, * FROM fh
UNION ALL SELECT 'friendships_day', * FROM fd
UNION ALL SELECT 'friendships_week', * FROM fw
UNION ALL SELECT 'postrank_hour', {_ws('ts', _HOUR_MS)}, min(ts) FROM dc GROUP BY 2
UNION ALL SELECT 'postrank_day', {_ws('ts', _DAY_MS)}, min(ts) FROM dc GROUP BY 2
UNION ALL SELECT 'postrank_week', {_ws('ts', _WEEK_MS)}, min(ts) FROM dc GROUP BY 2
UNION ALL SELECT 'userrank_hour', window_start, min(first_ts) FROM hourly GROUP BY 2
UNION ALL SELECT 'userrank_day', {_ws('window_start', _DAY_MS)}, min(first_ts) FROM hourly GROUP BY 2
UNION ALL SELECT 'userrank_week', {_ws('window_start', _WEEK_MS)}, min(first_ts)
  FROM hourly GROUP BY 2"""

INCREMENTAL_DEDUP_MERGE_SQL = f"""WITH {_KEPT},
d AS (SELECT DISTINCT seq FROM friendships),
p AS (SELECT seq AS split FROM d ORDER BY seq
      LIMIT 1 OFFSET (SELECT (count(*) - 1) // 2 FROM d))
SELECT kept.* FROM kept, p WHERE kept.seq > p.split"""

# Raw logs: split on '|' keeping empty fields; strict shapes for times and ids.
_TS_SHAPE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}(\d{2})?)"
_ID_SHAPE = r"[+-]?\d+"


def _id_ok(expr: str) -> str:
    return f"(regexp_full_match({expr}, '{_ID_SHAPE}') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"


def _parsed_lines(table: str, n_fields: int) -> str:
    return f"""l AS (SELECT line_no, value, string_split(value, '|') AS f FROM {table}),
t AS (
  SELECT *, f[1] AS raw_ts,
    CASE WHEN regexp_full_match(f[1], '{_TS_SHAPE}') THEN
      try_strptime(substr(f[1], 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS local_ts,
    CASE WHEN substr(f[1], 24) = 'Z' THEN 0
         ELSE (CASE WHEN substr(f[1], 24, 1) = '-' THEN -1 ELSE 1 END)
              * (TRY_CAST(substr(f[1], 25, 2) AS INTEGER) * 60
                 + coalesce(TRY_CAST(nullif(substr(f[1], 27, 2), '') AS INTEGER), 0)) END
      AS offset_min
  FROM l WHERE len(f) >= {n_fields}),
p AS (
  SELECT *, to_timestamp(0) + to_microseconds(epoch_us(local_ts) - CAST(offset_min AS BIGINT) * 60000000)
    AS ts, CAST(substr(raw_ts, 12, 2) AS INTEGER) AS local_hour
  FROM t WHERE local_ts IS NOT NULL)
"""


INGEST_FRIENDSHIP_LOG_SQL = f"""WITH {_parsed_lines('friendship_lines', 3)}
SELECT line_no, ts, CAST(f[2] AS BIGINT) AS following_user,
       CAST(f[3] AS BIGINT) AS followed_user, local_hour
FROM p WHERE {_id_ok('f[2]')} AND {_id_ok('f[3]')}"""

INGEST_POST_LOG_SQL = f"""WITH {_parsed_lines('post_lines', 5)}
SELECT line_no, ts, CAST(f[2] AS BIGINT) AS post_id, CAST(f[3] AS BIGINT) AS user_id,
       f[4] AS post, f[5] AS user_name
FROM p WHERE {_id_ok('f[2]')} AND {_id_ok('f[3]')}"""

INGEST_COMMENT_LOG_SQL = f"""WITH {_parsed_lines('comment_lines', 7)}
SELECT line_no, ts, CAST(f[2] AS BIGINT) AS comment_id, CAST(f[3] AS BIGINT) AS user_id,
       f[4] AS comment, f[5] AS user_name,
       CAST(nullif(f[6], '') AS BIGINT) AS comment_replied,
       CAST(nullif(f[7], '') AS BIGINT) AS post_commented
FROM p WHERE {_id_ok('f[2]')} AND {_id_ok('f[3]')}
  AND (f[6] = '' OR {_id_ok('f[6]')}) AND (f[7] = '' OR {_id_ok('f[7]')})"""

SCAN_EVENT_LINES_SQL = """SELECT 'friendships' AS source, line_no, value FROM friendship_lines
UNION ALL SELECT 'posts', line_no, value FROM post_lines
UNION ALL SELECT 'comments', line_no, value FROM comment_lines"""


def _summary_part(source: str, table: str, good_sql: str) -> str:
    return f"""SELECT '{source}' AS source, CAST(count(*) AS BIGINT) AS total_lines,
  CAST((SELECT count(*) FROM ({good_sql})) AS BIGINT) AS good_lines,
  CAST(count(*) - (SELECT count(*) FROM ({good_sql})) AS BIGINT) AS bad_lines,
  CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS blank_lines
FROM {table}"""


INGEST_ERROR_SUMMARY_SQL = " UNION ALL ".join(
    _summary_part(s, t, g)
    for s, t, g in (
        ("friendships", "friendship_lines", INGEST_FRIENDSHIP_LOG_SQL),
        ("posts", "post_lines", INGEST_POST_LOG_SQL),
        ("comments", "comment_lines", INGEST_COMMENT_LOG_SQL),
    )
)


# --- published points and report lines -------------------------------------------

_FRIENDSHIP_RESULTS = {
    "friendships_day": FRIENDSHIPS_DAY_SQL,
    "friendships_week": FRIENDSHIPS_WEEK_SQL,
    "friendships_all": FRIENDSHIPS_HOUR_SQL,
}
_POST_RESULTS = {
    "postrank_hour": POSTRANK_HOUR_SQL,
    "postrank_day": POSTRANK_DAY_SQL,
    "postrank_week": POSTRANK_WEEK_SQL,
}
_USER_RESULTS = {
    "userrank_hour": USERRANK_HOUR_SQL,
    "userrank_day": USERRANK_DAY_SQL,
    "userrank_week": USERRANK_WEEK_SQL,
}


def _histogram_points(series: str, query: str) -> str:
    return f"""SELECT '{series}' AS series, epoch_ms(first_ts) AS time_ms, hour_label AS field,
       CAST(friendships AS BIGINT) AS value_long, CAST(NULL AS VARCHAR) AS value_str
FROM ({query})"""


def _id_value(series: str) -> tuple[str, str]:
    return ("post_id", "comments") if series.startswith("postrank") else ("user_id", "score")


def _ranking_points(series: str, query: str) -> str:
    id_col, value = _id_value(series)
    return f"""SELECT '{series}' AS series, epoch_ms(first_ts) AS time_ms,
       CAST({id_col} AS VARCHAR) AS field, CAST({value} AS BIGINT) AS value_long,
       CAST(NULL AS VARCHAR) AS value_str
FROM ({query})"""


def _rank_points(series: str, query: str) -> str:
    id_col, value = _id_value(series)
    return f"""SELECT '{series}_rank' AS series, epoch_ms(first_ts) AS time_ms, 'rank' AS field,
       CAST(NULL AS BIGINT) AS value_long,
       '{{' || string_agg(CAST({id_col} AS VARCHAR) || '=' || CAST({value} AS VARCHAR), ', '
                          ORDER BY rank) || '}}' AS value_str
FROM ({query}) GROUP BY window_start, first_ts"""


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


EXPORT_FRIENDSHIP_POINTS_SQL = _union(
    [_histogram_points(s, q) for s, q in _FRIENDSHIP_RESULTS.items()])
EXPORT_POST_RANK_POINTS_SQL = _union([_ranking_points(s, q) for s, q in _POST_RESULTS.items()])
EXPORT_USER_RANK_POINTS_SQL = _union([_ranking_points(s, q) for s, q in _USER_RESULTS.items()])
EXPORT_RANK_SUMMARY_POINTS_SQL = _union(
    [_rank_points(s, q) for s, q in {**_POST_RESULTS, **_USER_RESULTS}.items()])
PUBLISH_FRIENDSHIP_SERIES_SQL = EXPORT_FRIENDSHIP_POINTS_SQL
PUBLISH_POSTRANK_SERIES_SQL = _union(
    [EXPORT_POST_RANK_POINTS_SQL] + [_rank_points(s, q) for s, q in _POST_RESULTS.items()])
PUBLISH_USERRANK_SERIES_SQL = _union(
    [EXPORT_USER_RANK_POINTS_SQL] + [_rank_points(s, q) for s, q in _USER_RESULTS.items()])
PUBLISH_ALL_SERIES_SQL = _union([
    EXPORT_FRIENDSHIP_POINTS_SQL, EXPORT_POST_RANK_POINTS_SQL, EXPORT_USER_RANK_POINTS_SQL,
    EXPORT_RANK_SUMMARY_POINTS_SQL])
RESUME_PUBLISH_AFTER_STOP_SQL = PUBLISH_ALL_SERIES_SQL

_CODED_RESULTS = {
    "userrank_hour": USERRANK_HOUR_SQL,
    "userrank_day": USERRANK_DAY_AS_CODED_SQL,
    "userrank_week": USERRANK_WEEK_AS_CODED_SQL,
}
PUBLISH_ALL_SERIES_AS_CODED_SQL = _union(
    [_histogram_points(s, q) for s, q in {**_FRIENDSHIP_RESULTS,
                                          "friendships_week": FRIENDSHIPS_WEEK_AS_CODED_SQL}.items()]
    + [EXPORT_POST_RANK_POINTS_SQL]
    + [_ranking_points(s, q) for s, q in _CODED_RESULTS.items()]
    + [_rank_points(s, q) for s, q in {**_POST_RESULTS, **_CODED_RESULTS}.items()]
)

# The same series over the typed rows parsed from the raw logs, with line_no
# as the arrival order.
PUBLISH_FROM_LOGS_SQL = f"""WITH
friendships AS (SELECT line_no AS seq, ts, following_user, followed_user, local_hour
                FROM ({INGEST_FRIENDSHIP_LOG_SQL})),
posts AS (SELECT line_no AS seq, ts, post_id, user_id, post, user_name
          FROM ({INGEST_POST_LOG_SQL})),
comments AS (SELECT line_no AS seq, ts, comment_id, user_id, comment, user_name,
                    comment_replied, post_commented FROM ({INGEST_COMMENT_LOG_SQL}))
SELECT * FROM ({PUBLISH_ALL_SERIES_SQL})"""


def _histogram_lines(series: str, query: str) -> str:
    return f"""SELECT '{series}' AS series, epoch_ms(first_ts) AS time_ms,
       CAST(epoch_ms(first_ts) AS VARCHAR) || ' , ' ||
       string_agg(hour_label || ' , ' || CAST(friendships AS VARCHAR), ' , ' ORDER BY hour_label)
       AS line
FROM ({query}) GROUP BY window_start, first_ts"""


def _ranking_lines(series: str, query: str) -> str:
    id_col, value = _id_value(series)
    return f"""SELECT '{series}' AS series, epoch_ms(first_ts) AS time_ms,
       CAST(epoch_ms(first_ts) AS VARCHAR) || ' , ' ||
       string_agg(CAST({id_col} AS VARCHAR) || ' , ' || CAST({value} AS VARCHAR), ' , '
                  ORDER BY rank) AS line
FROM ({query}) GROUP BY window_start, first_ts"""


REPORT_FRIENDSHIP_LINES_SQL = _union(
    [_histogram_lines(s, q) for s, q in _FRIENDSHIP_RESULTS.items()])
REPORT_RANK_LINES_SQL = _union(
    [_ranking_lines(s, q) for s, q in {**_POST_RESULTS, **_USER_RESULTS}.items()])

FOLLOWER_COUNTS_DAY_SQL = f"""WITH {_KEPT},
per_user AS (SELECT {_ws('ts', _DAY_MS)} AS window_start, followed_user AS user_id,
                    CAST(count(*) AS BIGINT) AS new_followers FROM kept GROUP BY 1, 2)
SELECT window_start, user_id, new_followers,
       CAST(new_followers AS DOUBLE) / sum(new_followers) OVER (PARTITION BY window_start) AS share
FROM per_user"""


def _replays(table: str, id_col: str, content: list[str], source: str) -> str:
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM f_{c}" for c in content)
    firsts = ", ".join(f"{c} AS f_{c}" for c in content)
    return f"""SELECT {_ws('r.ts', _DAY_MS)} AS window_start, '{source}' AS source,
       CAST(count(*) FILTER (WHERE {same}) AS BIGINT) AS replays_exact,
       CAST(count(*) FILTER (WHERE NOT ({same})) AS BIGINT) AS replays_changed
FROM {table} r JOIN (
  SELECT {id_col} AS fid, seq AS first_seq, {firsts} FROM (
    SELECT *, row_number() OVER (PARTITION BY {id_col} ORDER BY seq) AS rn FROM {table})
  WHERE rn = 1) f ON r.{id_col} = f.fid
WHERE r.seq <> f.first_seq
GROUP BY 1"""


POST_REPLAY_AUDIT_SQL = (
    _replays("posts", "post_id", ["user_id", "post", "user_name"], "posts")
    + "\nUNION ALL\n"
    + _replays("comments", "comment_id",
               ["user_id", "comment", "user_name", "comment_replied", "post_commented"], "comments")
)


POST_DISCUSSIONS_SQL = f"""WITH roots AS ({COMMENT_THREAD_ROOTS_SQL}),
c AS (SELECT r.root_post, r.depth, f.user_id, f.ts FROM roots r JOIN (
        SELECT comment_id, arg_min(user_id, seq) AS user_id, arg_min(ts, seq) AS ts
        FROM comments GROUP BY 1) f USING (comment_id) WHERE r.root_post IS NOT NULL),
p AS (SELECT post_id, arg_min(user_id, seq) AS author_id, arg_min(ts, seq) AS posted_at FROM posts GROUP BY 1),
ids AS (SELECT post_id FROM p UNION SELECT root_post FROM c)
SELECT i.post_id, any_value(p.author_id) AS author_id, any_value(p.posted_at) AS posted_at,
       count(*) FILTER (WHERE c.depth = 0) AS direct_comments, count(*) FILTER (WHERE c.depth > 0) AS replies,
       count(DISTINCT c.user_id) AS participants, max(c.ts) AS last_comment_ts
FROM ids i LEFT JOIN p USING (post_id) LEFT JOIN c ON c.root_post = i.post_id GROUP BY 1"""

_SPACES = "\\t\\n\\x0B\\f\\r\\x{85}\\x{2028}\\x{2029}\\pZ"
USER_DISPLAY_NAMES_SQL = f"""WITH votes AS (
  SELECT user_id, regexp_replace(nfc_normalize(user_name), '^[{_SPACES}]+|[{_SPACES}]+$', '', 'g') AS name
  FROM (SELECT user_id, user_name FROM posts UNION ALL SELECT user_id, user_name FROM comments)),
counted AS (SELECT user_id, name, count(*) AS n FROM votes WHERE name <> '' GROUP BY 1, 2),
best AS (SELECT user_id, name, row_number() OVER (
           PARTITION BY user_id ORDER BY n DESC, encode(name)) AS place FROM counted)
SELECT u.user_id, best.name AS display_name FROM (SELECT DISTINCT user_id FROM votes) u
LEFT JOIN best ON best.user_id = u.user_id AND place = 1"""

USER_RETENTION_WEEK_SQL = f"""WITH scores AS ({USER_SCORES_WEEK_SQL}),
firsts AS (SELECT user_id, min(window_start) AS cohort_week FROM scores GROUP BY 1)
SELECT cohort_week, CAST((epoch_ms(window_start) - epoch_ms(cohort_week)) // {_WEEK_MS} AS INTEGER) AS weeks_since,
       (SELECT count(*) FROM firsts f WHERE f.cohort_week = firsts.cohort_week) AS cohort_users,
       count(*) AS active_users
FROM scores JOIN firsts USING (user_id) GROUP BY 1, 2"""

_RANKED = _union([
    f"SELECT '{series}' AS series, {size} AS ms, window_start, rank, {i} AS id, {v} AS score FROM ({q})"
    for i, v, queries in (
        ("post_id", "comments", {"postrank_hour": (POSTRANK_HOUR_SQL, _HOUR_MS), "postrank_day": (POSTRANK_DAY_SQL, _DAY_MS),
                                 "postrank_week": (POSTRANK_WEEK_SQL, _WEEK_MS)}),
        ("user_id", "score", {"userrank_hour": (USERRANK_HOUR_SQL, _HOUR_MS), "userrank_day": (USERRANK_DAY_SQL, _DAY_MS),
                              "userrank_week": (USERRANK_WEEK_SQL, _WEEK_MS)}))
    for series, (q, size) in queries.items()])
READABLE_RANKINGS_SQL = f"""WITH names AS ({USER_DISPLAY_NAMES_SQL}), ranked AS ({_RANKED}),
authors AS (SELECT post_id, arg_min(user_id, seq) AS author FROM posts GROUP BY 1),
placed AS (SELECT r.*, CASE WHEN starts_with(series, 'post') THEN author ELSE id END AS user_id
           FROM ranked r LEFT JOIN authors ON post_id = id)
SELECT p.series, p.window_start, CAST(p.rank AS INTEGER) AS rank, p.id, CAST(p.score AS BIGINT) AS score, p.user_id,
       display_name AS user_name, CAST(b.rank AS INTEGER) AS previous_rank
FROM placed p LEFT JOIN names USING (user_id)
LEFT JOIN ranked b ON b.series = p.series AND b.id = p.id AND epoch_ms(b.window_start) + p.ms = epoch_ms(p.window_start)"""

SERIES_CORRECTIONS_SQL = f"""SELECT series, time_ms, field,
  CASE WHEN o.found IS NULL THEN 'add' WHEN n.found IS NULL THEN 'remove' ELSE 'change' END AS action,
  o.value_long AS old_long, n.value_long AS new_long, o.value_str AS old_str, n.value_str AS new_str
FROM (SELECT *, 1 AS found FROM ({PUBLISH_ALL_SERIES_AS_CODED_SQL})) o
FULL JOIN (SELECT *, 1 AS found FROM ({PUBLISH_ALL_SERIES_SQL})) n USING (series, time_ms, field)
WHERE o.found IS DISTINCT FROM n.found OR o.value_long IS DISTINCT FROM n.value_long
   OR o.value_str IS DISTINCT FROM n.value_str"""
