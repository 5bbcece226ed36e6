"""DuckDB statements for the sequence jobs, stated with plain
whole-sequence windows (following frames, global ranks), which DuckDB runs
directly; tests compare each bucketed Spark job with its statement."""

_POS = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY idx) AS pos FROM sequences)
"""

_GPOS = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY seq_id, idx) AS pos FROM sequences)
"""

SORT_POSITIONS = """
SELECT seq_id, idx, value,
       row_number() OVER (PARTITION BY seq_id ORDER BY value ASC NULLS LAST, idx) AS new_pos
FROM sequences
"""

SORT_POSITIONS_GLOBAL = """
SELECT seq_id, idx, value,
       row_number() OVER (ORDER BY value ASC NULLS LAST, seq_id, idx) AS new_pos
FROM sequences
"""

_BAND = "(CASE WHEN value IS NULL THEN 3 WHEN value < 1 THEN 0 WHEN value = 1 THEN 1 ELSE 2 END)::INT"

THREE_WAY_PARTITION = f"""
SELECT seq_id, idx, {_BAND} AS band,
       row_number() OVER (PARTITION BY seq_id ORDER BY {_BAND}, idx) AS new_pos
FROM sequences
"""

THREE_WAY_PARTITION_GLOBAL = f"""
SELECT seq_id, idx, {_BAND} AS band,
       row_number() OVER (ORDER BY {_BAND}, seq_id, idx) AS new_pos
FROM sequences
"""

ZEROS_TO_END = """
SELECT seq_id, idx, value,
       row_number() OVER (PARTITION BY seq_id ORDER BY coalesce(value = 0, false), idx) AS new_pos
FROM sequences
"""

ZEROS_TO_END_GLOBAL = """
SELECT seq_id, idx,
       row_number() OVER (ORDER BY coalesce(value = 0, false), seq_id, idx) AS new_pos
FROM sequences
"""

REVERSE_IN_BLOCKS = (
    _POS
    + """, b AS (SELECT *, count(*) OVER (PARTITION BY seq_id) AS n, (pos - 1) // 5 AS blk FROM p)
SELECT seq_id, idx, pos, (blk * 5 + 1) + least((blk + 1) * 5, n) - pos AS new_pos FROM b
"""
)

REVERSE_IN_BLOCKS_GLOBAL = (
    _GPOS
    + """, b AS (SELECT *, count(*) OVER () AS n, (pos - 1) // 5 AS blk FROM p)
SELECT seq_id, idx, pos, (blk * 5 + 1) + least((blk + 1) * 5, n) - pos AS new_pos FROM b
"""
)

KTH_SMALLEST = """
SELECT seq_id, value FROM (
  SELECT seq_id, value, row_number() OVER (PARTITION BY seq_id ORDER BY value) AS r
  FROM sequences WHERE value IS NOT NULL) WHERE r = 3
"""

MEDIAN_PER_SEQUENCE = """
SELECT seq_id, m, value FROM (
  SELECT seq_id, value, row_number() OVER (PARTITION BY seq_id ORDER BY value) AS r,
         count(*) OVER (PARTITION BY seq_id) AS m
  FROM sequences WHERE value IS NOT NULL) WHERE r = (m + 1) // 2
"""

KTH_SMALLEST_GLOBAL = """
WITH r AS (SELECT value, row_number() OVER (ORDER BY value) AS r, count(*) OVER () AS n
           FROM sequences WHERE value IS NOT NULL),
want AS (SELECT 'min' AS label, 1::BIGINT AS k UNION ALL SELECT 'k3', 3
         UNION ALL SELECT 'median', ((SELECT count(value) FROM sequences) + 1) // 2
         UNION ALL SELECT 'max', (SELECT count(value) FROM sequences))
SELECT want.label, want.k::BIGINT AS k, r.value FROM want JOIN r ON r.r = want.k
"""

_RUNS = """
, v AS (SELECT *, sum(value::HUGEINT) OVER (PARTITION BY {part} ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS cum
        FROM p WHERE value IS NOT NULL),
e AS (SELECT *, min({{'p': cum - value, 'q': pos}}) OVER (PARTITION BY {part} ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS best
      FROM v),
r AS (SELECT {keys} (cum - best.p)::BIGINT AS total, best.q::BIGINT AS start_pos, pos::BIGINT AS end_pos,
             row_number() OVER (PARTITION BY {part} ORDER BY cum - best.p DESC, best.q, pos) AS pick FROM e)
SELECT {keys} total, start_pos, end_pos FROM r WHERE pick = 1
"""

LARGEST_SUM_RUN = _POS + _RUNS.format(part="seq_id", order="idx", keys="seq_id,")
LARGEST_SUM_RUN_GLOBAL = _GPOS + _RUNS.format(part="1", order="seq_id, idx", keys="")

LEADERS = (
    _POS
    + """, v AS (SELECT * FROM p WHERE value IS NOT NULL)
SELECT seq_id, idx, pos, value FROM v a
WHERE NOT EXISTS (SELECT 1 FROM v b WHERE b.seq_id = a.seq_id AND b.idx > a.idx AND b.value > a.value)
"""
)

LEADERS_GLOBAL = (
    _GPOS
    + """, v AS (SELECT *, max(value) OVER (ORDER BY seq_id, idx ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
       FROM p WHERE value IS NOT NULL)
SELECT seq_id, idx, pos, value FROM v WHERE later IS NULL OR value >= later
"""
)

BALANCE_POINTS = (
    _POS
    + """, v AS (SELECT *,
    coalesce(sum(value::HUGEINT) OVER (PARTITION BY seq_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lhs,
    coalesce(sum(value::HUGEINT) OVER (PARTITION BY seq_id ORDER BY idx ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS rhs
  FROM p WHERE value IS NOT NULL)
SELECT seq_id, idx, pos FROM v WHERE lhs = rhs
"""
)

BALANCE_POINTS_GLOBAL = (
    _GPOS
    + """, v AS (SELECT *,
    coalesce(sum(value::HUGEINT) OVER (ORDER BY seq_id, idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lhs,
    coalesce(sum(value::HUGEINT) OVER (ORDER BY seq_id, idx ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS rhs
  FROM p WHERE value IS NOT NULL)
SELECT seq_id, idx, pos FROM v WHERE lhs = rhs
"""
)
