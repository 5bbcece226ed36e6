"""DuckDB statements for the click jobs, written from the rules
rather than from the Spark formulas: sessions come from a row-by-row
recursive walk, not from prefix sums or folds.  Tables are views named
after the landed tables.  Tests compare each job with its statement.
"""

# Usable clicks, one row per click_id, with the whole-second time t.
VALID_CLICKS = r"""
WITH one AS (
  SELECT * FROM click_log QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY ingest_time) = 1
), m AS (
  SELECT *, regexp_extract(click_time,
      '^\s*(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?\s*$',
      ['y','mo','d','h','mi','s','f','z']) AS p,
    regexp_full_match(coalesce(click_time, ''),
      '^\s*(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?\s*$') AS shaped
  FROM one
), w AS (
  SELECT *, CASE WHEN shaped AND p.h::INT <= 23 AND p.mi::INT <= 59
                   AND coalesce(nullif(p.s, '')::INT, 0) <= 59
                   AND (p.z IN ('', 'Z') OR substr(p.z, 5, 2)::INT <= 59)
            THEN try(make_timestamp(p.y::BIGINT, p.mo::BIGINT, p.d::BIGINT, p.h::BIGINT, p.mi::BIGINT,
                 coalesce(nullif(p.s, '')::DOUBLE, 0)
                 + coalesce(rpad(substr(nullif(p.f, ''), 1, 6), 6, '0')::DOUBLE / 1e6, 0)))
            END AS wall,
         CASE WHEN p.z IN ('', 'Z') OR NOT shaped THEN 0
              ELSE (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                   * (substr(p.z, 2, 2)::INT * 60 + substr(p.z, 5, 2)::INT) END AS zone_min
  FROM m
), v AS (
  SELECT click_id, user_id, page, device, ingest_time,
         epoch_us(wall) - zone_min::BIGINT * 60000000 AS us
  FROM w WHERE wall IS NOT NULL AND user_id IS NOT NULL
)
SELECT click_id, user_id, page, device, ingest_time, us, floor(us / 1e6)::BIGINT AS t FROM v
"""

# Per user and distinct second: gap sessions, one-time cap and rolling cap,
# walked row by row in time order.
SESSION_WALK = (
    "WITH RECURSIVE vc AS (" + VALID_CLICKS + r"""),
d AS (SELECT DISTINCT user_id, t FROM vc),
o AS (SELECT user_id, t, row_number() OVER (PARTITION BY user_id ORDER BY t) AS rn,
             lag(t) OVER (PARTITION BY user_id ORDER BY t) AS prev FROM d),
walk AS (
  SELECT user_id, rn, t, prev, 0 AS g, t AS gs0, t AS anchor, 1 AS rno FROM o WHERE rn = 1
  UNION ALL
  SELECT o.user_id, o.rn, o.t, o.prev,
         w.g + CASE WHEN o.t - w.t > 1800 THEN 1 ELSE 0 END,
         CASE WHEN o.t - w.t > 1800 THEN o.t ELSE w.gs0 END,
         CASE WHEN o.t - w.t > 1800 OR o.t > w.anchor + 7200 THEN o.t ELSE w.anchor END,
         w.rno + CASE WHEN o.t - w.t > 1800 OR o.t > w.anchor + 7200 THEN 1 ELSE 0 END
  FROM walk w JOIN o ON o.user_id = w.user_id AND o.rn = w.rn + 1
)
SELECT user_id, t, prev, g, gs0, anchor, rno,
       CASE WHEN prev IS NOT NULL AND t - prev > 1800 THEN 1 ELSE 0 END AS is_break,
       CASE WHEN t - gs0 > 7200 THEN 1 ELSE 0 END AS over_cap
FROM walk
"""
)

CLICK_EVENT_GAPS = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.click_id, vc.user_id,
       CASE WHEN s.prev IS NULL THEN 0.0 ELSE (s.t - s.prev) / 60.0 END AS gap_minutes,
       s.is_break::INT AS is_break
FROM vc JOIN s USING (user_id, t)
"""
)

CLICK_GAP_SESSIONS = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.click_id, vc.user_id, (s.g + 1)::INT AS session_no,
       vc.user_id || ' session_val----->' || (s.g + 1)::VARCHAR AS session_id
FROM vc JOIN s USING (user_id, t)
"""
)

CLICK_SESSION_ELAPSED = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.click_id, vc.user_id, (s.g + 1)::INT AS gap_session,
       (CASE WHEN s.prev IS NULL OR s.is_break = 1 THEN 0 ELSE s.t - s.prev END)::BIGINT AS step_seconds,
       (s.t - s.gs0)::BIGINT AS elapsed_seconds, s.over_cap::INT AS over_cap
FROM vc JOIN s USING (user_id, t)
"""
)

CLICK_SESSIONS_ROLLING = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.click_id, vc.user_id, s.rno::INT AS session_no, to_timestamp(s.anchor) AS session_start,
       vc.user_id || ' session_val----->' || s.rno::VARCHAR AS session_id
FROM vc JOIN s USING (user_id, t)
"""
)

SESSION_SUMMARY = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.user_id, s.rno::INT AS session_no, to_timestamp(min(s.t)) AS started_at,
       to_timestamp(max(s.t)) AS ended_at, count(*)::BIGINT AS clicks,
       (max(s.t) - min(s.t))::BIGINT AS duration_seconds
FROM vc JOIN s USING (user_id, t) GROUP BY vc.user_id, s.rno
"""
)

SESSION_NUMBERING_DIFF = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.click_id, vc.user_id, (s.g + s.over_cap + 1)::INT AS once_no, s.rno::INT AS rolling_no
FROM vc JOIN s USING (user_id, t) WHERE s.g + s.over_cap + 1 <> s.rno
"""
)

ONE_TIME_CAP_SESSIONS_JOB = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.click_id, vc.user_id, make_timestamp(vc.us) AS click_time, s.is_break::INT AS is_break,
       (CASE WHEN s.prev IS NULL OR s.is_break = 1 THEN 0 ELSE s.t - s.prev END)::BIGINT AS step_seconds,
       (s.g + s.over_cap + 1)::INT AS session_no,
       vc.user_id || ' session_val----->' || (s.g + s.over_cap + 1)::VARCHAR AS session_id
FROM vc JOIN s USING (user_id, t)
"""
)

SESSION_DAILY_STATS = (
    "WITH ss AS (" + SESSION_SUMMARY + r""")
SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS sessions,
       sum(clicks)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS users,
       avg(duration_seconds)::DOUBLE AS mean_duration_seconds
FROM ss GROUP BY 1
"""
)

TOP_USERS_BY_SESSIONS = (
    "WITH ss AS (" + SESSION_SUMMARY + r"""), u AS (
  SELECT user_id, count(*)::BIGINT AS sessions, sum(clicks)::BIGINT AS clicks FROM ss GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sessions DESC, clicks DESC, user_id)::INT AS rank,
         user_id, sessions, clicks FROM u) WHERE rank <= 10
"""
)

SESSION_LENGTH_HISTOGRAM = (
    "WITH ss AS (" + SESSION_SUMMARY + r"""),
b AS (SELECT unnest([0, 1, 60, 300, 900, 1800, 3600, 7200])::BIGINT AS bucket_from_seconds),
j AS (SELECT ss.*, (SELECT max(bucket_from_seconds) FROM b WHERE bucket_from_seconds <= duration_seconds) AS bk FROM ss)
SELECT b.bucket_from_seconds, count(j.bk)::BIGINT AS sessions, coalesce(sum(j.clicks), 0)::BIGINT AS clicks
FROM b LEFT JOIN j ON j.bk = b.bucket_from_seconds GROUP BY 1
"""
)

LANDING_PAGES = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r"""),
c AS (SELECT vc.*, s.rno FROM vc JOIN s USING (user_id, t)),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY user_id, rno ORDER BY t, click_id) = 1)
SELECT page, count(*)::BIGINT AS sessions, count(DISTINCT user_id)::BIGINT AS users FROM f GROUP BY page
"""
)

EVENTS_GAP_SESSIONS = r"""
WITH e AS (SELECT event_id, user_id, ts, floor(epoch_us(ts) / 1e6)::BIGINT AS t
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT DISTINCT user_id, t FROM e),
b AS (SELECT user_id, t, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800 THEN 1 ELSE 0 END AS brk FROM d),
g AS (SELECT user_id, t, sum(brk) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS g FROM b)
SELECT e.event_id, e.user_id, e.ts, (g.g + 1)::INT AS session_no FROM e JOIN g USING (user_id, t)
"""

CLICK_INGEST_CLEAN = r"""
WITH c AS (SELECT click_id, count(*)::BIGINT AS copies FROM click_log GROUP BY 1),
one AS (SELECT * FROM click_log QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY ingest_time) = 1),
vc AS (""" + VALID_CLICKS + r""")
SELECT one.click_id, one.user_id,
       CASE WHEN vc.click_id IS NOT NULL THEN make_timestamp(vc.us) END AS event_time,
       one.page, one.device,
       CASE WHEN one.user_id IS NULL THEN 'null_user' WHEN vc.click_id IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
       c.copies,
       CASE WHEN vc.click_id IS NOT NULL THEN trunc((epoch_us(one.ingest_time) - vc.us) / 1e6)::BIGINT END AS late_seconds
FROM one JOIN c USING (click_id) LEFT JOIN vc USING (click_id)
"""

SESSIONS_INCREMENTAL_MERGE = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.user_id, s.rno::INT AS session_no, to_timestamp(min(s.t)) AS started_at,
       to_timestamp(max(s.t)) AS ended_at, count(*)::BIGINT AS clicks
FROM vc JOIN s USING (user_id, t) GROUP BY vc.user_id, s.rno
"""
)

STREAM_GAP_SESSIONS = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.user_id, to_timestamp(min(s.t)) AS session_start, to_timestamp(max(s.t)) AS session_end,
       count(*)::BIGINT AS clicks
FROM vc JOIN s USING (user_id, t) GROUP BY vc.user_id, s.g
"""
)

STREAM_CAPPED_SESSIONS = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r""")
SELECT vc.user_id, to_timestamp(min(s.t)) AS session_start, to_timestamp(max(s.t)) AS session_end,
       count(*)::BIGINT AS clicks
FROM vc JOIN s USING (user_id, t) GROUP BY vc.user_id, s.rno
"""
)

STREAM_CLICK_INGEST = (
    "WITH vc AS (" + VALID_CLICKS + r""")
SELECT click_id, user_id, make_timestamp(us) AS event_time, page, device FROM vc
"""
)

# Clicks whose user is the pair of user and device; ``own`` is the user alone.
_DEVICE_CLICKS = (
    "SELECT click_id, user_id AS own, device, t, user_id || chr(31) || coalesce(device, chr(30)) AS user_id FROM ("
    + VALID_CLICKS + ")"
)

SESSIONS_ROLLING_BY_DEVICE = (
    "WITH s AS (" + SESSION_WALK.replace(VALID_CLICKS, _DEVICE_CLICKS) + "), vc AS (" + _DEVICE_CLICKS + r""")
SELECT vc.click_id, vc.own AS user_id, vc.device, s.rno::INT AS session_no, to_timestamp(s.anchor) AS session_start
FROM vc JOIN s USING (user_id, t)
"""
)

_SESSION_CLICKS = (
    "WITH s AS (" + SESSION_WALK + "), vc AS (" + VALID_CLICKS + r"""),
c AS (SELECT vc.user_id, vc.page, s.rno, s.anchor, row_number() OVER (PARTITION BY vc.user_id, s.rno ORDER BY vc.t, vc.click_id) AS k
      FROM vc JOIN s USING (user_id, t))
"""
)

PAGE_TRANSITIONS = _SESSION_CLICKS + """
SELECT a.page AS from_page, b.page AS to_page, count(*)::BIGINT AS transitions, count(DISTINCT a.user_id)::BIGINT AS users
FROM c a JOIN c b ON a.user_id = b.user_id AND a.rno = b.rno AND b.k = a.k + 1 GROUP BY ALL
"""

CHECKOUT_FUNNEL_DAILY = _SESSION_CLICKS + """,
f AS (SELECT user_id, rno, min(k) AS k FROM c WHERE page LIKE '/search/%' GROUP BY ALL),
g AS (SELECT user_id, rno, min(c.k) AS k FROM c JOIN f USING (user_id, rno) WHERE c.page LIKE '/cart/%' AND c.k > f.k GROUP BY ALL),
h AS (SELECT DISTINCT user_id, rno FROM c JOIN g USING (user_id, rno) WHERE c.page LIKE '/checkout/%' AND c.k > g.k),
o AS (SELECT user_id, rno, to_timestamp(min(anchor))::DATE AS day FROM c GROUP BY ALL)
SELECT day, count(*)::BIGINT AS sessions, count(f.rno)::BIGINT AS searched, count(g.rno)::BIGINT AS carted, count(h.rno)::BIGINT AS checked_out
FROM o LEFT JOIN f USING (user_id, rno) LEFT JOIN g USING (user_id, rno) LEFT JOIN h USING (user_id, rno) GROUP BY day
"""
