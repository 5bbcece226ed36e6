"""DuckDB statements for the power-pair jobs: x^y > y^x
compared through logarithms (y ln x > x ln y; the only exact tie between
distinct values is 2^4 = 4^2) over all distinct value pairs of a case, with
counts multiplied back."""

_CMP = """
CASE
  WHEN x = y THEN false
  WHEN x = 0 THEN false
  WHEN y = 0 THEN true
  WHEN (x = 2 AND y = 4) OR (x = 4 AND y = 2) THEN false
  ELSE y * ln(x) > x * ln(y)
END
"""

_HIST = """
lx AS (SELECT case_id, x, count(*) AS nx FROM pair_left WHERE x >= 0 GROUP BY 1, 2),
ry AS (SELECT case_id, y, count(*) AS ny FROM pair_right WHERE y >= 0 GROUP BY 1, 2)
"""

POWER_PAIRS_COUNT = f"""
WITH {_HIST},
cases AS (SELECT case_id FROM pair_left UNION SELECT case_id FROM pair_right),
p AS (SELECT lx.case_id, sum(nx * ny) FILTER (WHERE {_CMP}) AS pairs
      FROM lx JOIN ry ON lx.case_id = ry.case_id GROUP BY 1)
SELECT cases.case_id, coalesce(p.pairs, 0)::BIGINT AS pairs FROM cases LEFT JOIN p USING (case_id)
"""

POWER_PAIRS_GLOBAL = f"""
WITH lx AS (SELECT x, count(*) AS nx FROM pair_left WHERE x >= 0 GROUP BY 1),
ry AS (SELECT y, count(*) AS ny FROM pair_right WHERE y >= 0 GROUP BY 1)
SELECT coalesce(sum(nx * ny) FILTER (WHERE {_CMP}), 0)::BIGINT AS pairs FROM lx, ry
"""
