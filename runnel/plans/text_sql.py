"""DuckDB statements for the token-count jobs."""

_TOKENS = "SELECT *, unnest(string_split(value, ' ')) AS word FROM text_lines"

WORD_COUNT = f"SELECT word, count(*)::BIGINT AS count FROM ({_TOKENS}) GROUP BY word"

TOP_WORDS = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count
  FROM ({WORD_COUNT})) WHERE rank <= 100
"""

WORD_FILE_FREQUENCY = f"""
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS count
FROM ({_TOKENS}) GROUP BY word
"""

WORD_COUNT_EACH_LINE = f"""
SELECT line_id, word, count(*)::BIGINT AS count FROM ({_TOKENS}) GROUP BY line_id, word
"""

WORD_COUNT_BY_LINE_CONTENT = f"""
WITH c AS (SELECT value AS line, word, count(*)::BIGINT AS count FROM ({_TOKENS}) GROUP BY value, word)
SELECT line, word, count, row_number() OVER (ORDER BY line DESC, word DESC) AS pos FROM c
"""

TERM_COUNT_EACH_LINE = """
SELECT line_id, len(list_filter(string_split(value, ' '), lambda x: x = 'is'))::BIGINT AS term_count
FROM text_lines
"""

TERM_TOTAL_IN_CORPUS = f"""
SELECT count(*) FILTER (WHERE word = 'human')::BIGINT AS total FROM ({_TOKENS})
"""

APPROX_TOP_WORDS = f"""
WITH c AS ({WORD_COUNT})
SELECT word, count AS count_estimate FROM c WHERE count >= 0.001 * (SELECT sum(count) FROM c)
"""

DOCUMENTS_WORD_COUNT = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM l)
GROUP BY word
"""

WORD_COUNT_PER_DAY = f"""
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS day, word, count(*)::BIGINT AS count FROM ({_TOKENS}) GROUP BY ALL
"""

WORD_TF_IDF = f"""
WITH c AS (SELECT file_name, word, count(*)::BIGINT AS count FROM ({_TOKENS}) GROUP BY ALL)
SELECT file_name, word, count,
       count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS tf_idf
FROM c
"""

WORD_COLLOCATIONS = """
WITH t AS (SELECT string_split(value, ' ') AS w FROM text_lines),
p AS (SELECT unnest(w[1:len(w) - 1]) AS word, unnest(w[2:len(w)]) AS next_word FROM t WHERE len(w) > 1),
c AS (SELECT word, next_word, count(*)::BIGINT AS count FROM p GROUP BY ALL)
SELECT word, next_word, count, count::DOUBLE * (SELECT count(*) FROM p)
       / (sum(count) OVER (PARTITION BY word)::DOUBLE * sum(count) OVER (PARTITION BY next_word)) AS lift
FROM c
"""
