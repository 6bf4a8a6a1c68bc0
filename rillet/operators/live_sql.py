"""Reference SQL for the jobs that cut live feeds into intervals of arrival."""

# Text of a connection is joined in order of its reads; a line arrived with the read that holds its terminator.
LIVE_DISTINCT_NUMBERS_SQL = r"""
WITH runs AS (
  SELECT run_id, checkpoint_dir, try_cast(argv[3] AS INT) AS batch_ms FROM job_runs
  WHERE job = 'distinct_numbers' AND len(argv) >= 4
    AND regexp_full_match(argv[2], '[+-]?[0-9]+') AND regexp_full_match(argv[3], '[+-]?[0-9]+') AND regexp_full_match(argv[4], '[+-]?[0-9]+')
    AND try_cast(argv[2] AS INT) IS NOT NULL AND try_cast(argv[3] AS INT) > 0 AND try_cast(argv[4] AS INT) IS NOT NULL
), pieces AS (
  SELECT conn_id, received_at, sum(length(data)) OVER (PARTITION BY conn_id ORDER BY read_id) AS upto FROM socket_reads WHERE data <> ''
), texts AS (
  SELECT conn_id, string_agg(data, '' ORDER BY read_id) AS text FROM socket_reads GROUP BY conn_id
), parts AS (
  -- Each line with its terminator, then the text after the last one.
  SELECT conn_id, unnest(regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+$')) AS part, generate_subscripts(regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+$'), 1) AS i
  FROM texts
), placed AS (
  SELECT conn_id, part, sum(length(part)) OVER (PARTITION BY conn_id ORDER BY i) - CASE WHEN part LIKE '%' || chr(13) || chr(10) THEN 1 ELSE 0 END AS at FROM parts
), arrived AS (
  SELECT conn_id, part, (SELECT min(received_at) FROM pieces p WHERE p.conn_id = placed.conn_id AND p.upto >= placed.at) AS received_at FROM placed
), lines AS (
  SELECT checkpoint_dir, run_id, part, make_timestamp((epoch_us(received_at) // (batch_ms::BIGINT * 1000) + 1) * batch_ms * 1000) AS batch_time
  FROM arrived JOIN socket_connections USING (conn_id) JOIN runs USING (run_id)
), numbers AS (
  SELECT checkpoint_dir, try_cast(token AS BIGINT) AS number, min((batch_time, run_id)) AS first
  FROM (SELECT checkpoint_dir, run_id, batch_time, unnest(regexp_split_to_array(regexp_replace(part, '[\r\n]+$', ''), ' +')) AS token FROM lines)
  WHERE regexp_full_match(token, '[+-]?[0-9]+') AND try_cast(token AS BIGINT) IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT checkpoint_dir, run_id, batch_time, count(*) AS n_lines FROM lines GROUP BY ALL
), counted AS (
  SELECT run_id, batch_time, n_lines,
    (SELECT count(*) FROM numbers n WHERE n.checkpoint_dir = s.checkpoint_dir AND n.first <= (s.batch_time, s.run_id)) AS n_distinct
  FROM steps s
)
SELECT run_id, timezone('UTC', batch_time) AS batch_time, n_lines, n_distinct, n_distinct = 0 AS is_empty FROM counted
"""

LIVE_TOP_WORDS_SQL = r"""
WITH runs AS (
  SELECT run_id, checkpoint_dir, try_cast(argv[1] AS INT) AS batch_ms FROM job_runs
  WHERE job = 'top_words' AND len(argv) >= 2 AND regexp_full_match(argv[1], '[+-]?[0-9]+') AND regexp_full_match(argv[2], '[+-]?[0-9]+')
    AND try_cast(argv[1] AS INT) > 0 AND try_cast(argv[2] AS INT) IS NOT NULL
), posts AS (
  SELECT checkpoint_dir, run_id, text, make_timestamp((epoch_us(received_at) // (batch_ms::BIGINT * 1000) + 1) * batch_ms * 1000) AS batch_time
  FROM post_deliveries JOIN runs USING (run_id)
), intervals AS (
  SELECT *, row_number() OVER (PARTITION BY checkpoint_dir ORDER BY batch_time, run_id) AS i FROM (SELECT DISTINCT checkpoint_dir, run_id, batch_time FROM posts)
), words AS (
  SELECT checkpoint_dir, i, word, count(*) AS n
  FROM (SELECT checkpoint_dir, run_id, batch_time, unnest(regexp_split_to_array(text, '[ \n]+')) AS word FROM posts) JOIN intervals USING (checkpoint_dir, run_id, batch_time)
  WHERE regexp_matches(word, '[^\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') GROUP BY ALL
), ranked AS (
  SELECT t.run_id, t.batch_time, word, sum(n)::BIGINT AS n, row_number() OVER (PARTITION BY t.checkpoint_dir, t.i ORDER BY sum(n) DESC, word) AS rank
  FROM intervals t JOIN words w ON w.checkpoint_dir = t.checkpoint_dir AND w.i <= t.i GROUP BY t.checkpoint_dir, t.i, t.run_id, t.batch_time, word
)
SELECT run_id, timezone('UTC', t.batch_time) AS batch_time, rank IS NULL AS is_empty, rank, word, n
FROM intervals t LEFT JOIN (SELECT * FROM ranked WHERE rank <= 5) r USING (run_id, batch_time)
"""
