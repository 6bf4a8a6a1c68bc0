"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark code.

Each constant is a complete query over views named `job_runs`, `micro_batches`, `feed_lines`
and `tweets`. The SQL follows the definitions directly (regex word boundaries, brute-force
running totals) rather than the Spark plans, so that a test comparing the two catches mistakes
in either.
"""

from __future__ import annotations

# Batches with their run's job and checkpoint chain.
_BATCHES = r"""
cb AS (
  SELECT m.batch_id, m.run_id, m.batch_time, r.job, r.checkpoint_dir
  FROM micro_batches m LEFT JOIN job_runs r USING (run_id)
)"""

# Tokens of every feed line with their position and parsed value.
_TOKENS = r"""
toks AS (
  SELECT line_id, batch_id, pos::INTEGER AS pos, token,
         CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS number
  FROM (
    SELECT line_id, batch_id, unnest(generate_series(0, len(t) - 1)) AS pos, unnest(t) AS token
    FROM (SELECT line_id, batch_id,
                 list_filter(regexp_split_to_array(value, '[\n ]+'), lambda x: x <> '') AS t
          FROM feed_lines WHERE value IS NOT NULL)
  )
)"""

# Valid numbers delivered in batches of distinct-numbers chains, and their first sightings.
_NUMBERS = _BATCHES + "," + _TOKENS + r""",
nums AS (
  SELECT cb.checkpoint_dir, cb.run_id, cb.batch_id, cb.batch_time, toks.number
  FROM toks JOIN cb USING (batch_id)
  WHERE cb.job = 'distinct_numbers' AND toks.number IS NOT NULL
),
rd AS (
  SELECT checkpoint_dir, number,
         first(batch_id ORDER BY batch_time, batch_id) AS first_batch_id
  FROM nums GROUP BY checkpoint_dir, number
),
nb AS (SELECT * FROM cb WHERE job = 'distinct_numbers')"""

# The keywords of each top-words run, posts kept by them, and the words of kept posts.
_WORD_CTES = r"""
kw AS (
  SELECT run_id,
         coalesce(list_distinct(list_filter(list_transform(string_split(argv[3], ','),
             lambda k: lower(regexp_replace(k, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'))),
             lambda k: k <> '')), []) AS kws
  FROM job_runs WHERE job = 'top_words'
),
wb AS (SELECT cb.*, kw.kws FROM cb JOIN kw USING (run_id)),
posts AS (
  SELECT wb.checkpoint_dir, wb.run_id, wb.batch_id, wb.batch_time, t.status_id, t.user_id, t.received_at, t.text, t.hashtags
  FROM tweets t JOIN wb USING (batch_id)
  WHERE len(wb.kws) = 0
     OR (t.text IS NOT NULL AND len(list_filter(wb.kws, lambda k: regexp_matches(lower(t.text),
           '(^|[^\p{L}\p{N}_])' || regexp_escape(k) || '($|[^\p{L}\p{N}_])'))) > 0)
),
words AS (
  SELECT checkpoint_dir, run_id, batch_id, batch_time, status_id, w AS word
  FROM (SELECT *, unnest(regexp_split_to_array(text, '[\n ]+')) AS w FROM posts WHERE text IS NOT NULL)
  WHERE regexp_matches(w, '[^\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
),
bwc AS (
  SELECT checkpoint_dir, batch_id, batch_time, word, count(*)::BIGINT AS n
  FROM words GROUP BY ALL
)"""
_WORDS = _BATCHES + "," + _WORD_CTES

# ---------------------------------------------------------------- number feed

TOKENIZE_SQL = "WITH" + _TOKENS + " SELECT line_id, batch_id, pos, token FROM toks"

PARSE_LONG_SQL = "WITH" + _TOKENS + " SELECT line_id, batch_id, pos, token, number FROM toks"

VALID_LONG_FILTER_SQL = PARSE_LONG_SQL + " WHERE number IS NOT NULL"

REJECTED_TOKENS_SQL = "WITH" + _TOKENS + " SELECT line_id, batch_id, pos, token FROM toks WHERE number IS NULL"

LINE_STREAM_SQL = r"""
SELECT line_id, batch_id, unnest(generate_series(0, len(l) - 1))::INTEGER AS line_no, unnest(l) AS line
FROM (
  SELECT line_id, batch_id,
         CASE WHEN regexp_matches(value, '[\r\n]$') THEN p[1:len(p) - 1] ELSE p END AS l
  FROM (SELECT *, regexp_split_to_array(value, '\r\n|\r|\n') AS p FROM feed_lines WHERE value IS NOT NULL)
)"""

LINE_QUARANTINE_SQL = "WITH" + _BATCHES + r"""
SELECT f.line_id, f.batch_id,
       CASE WHEN cb.batch_id IS NULL THEN 'unknown_batch'
            WHEN cb.job IS DISTINCT FROM 'distinct_numbers' THEN 'wrong_job'
            WHEN f.value IS NULL THEN 'null_value' END AS reason
FROM feed_lines f LEFT JOIN cb USING (batch_id)
WHERE cb.batch_id IS NULL OR cb.job IS DISTINCT FROM 'distinct_numbers' OR f.value IS NULL"""

REDELIVERED_LINES_SQL = r"""
SELECT line_id, count(*) AS n_deliveries, count(DISTINCT batch_id) AS n_batches,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM feed_lines GROUP BY line_id HAVING count(*) > 1"""

TOKEN_OUTCOMES_PER_BATCH_SQL = "WITH" + _NUMBERS + r""",
lines AS (SELECT batch_id, count(*) AS n_lines FROM feed_lines GROUP BY batch_id),
tk AS (SELECT batch_id, count(*) AS n_tokens, count(number) AS n_valid FROM toks GROUP BY batch_id)
SELECT nb.batch_id, coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(n_valid, 0)::BIGINT AS n_valid, coalesce(n_tokens - n_valid, 0)::BIGINT AS n_rejected
FROM nb LEFT JOIN lines USING (batch_id) LEFT JOIN tk USING (batch_id)"""

RUNNING_DISTINCT_SQL = "WITH" + _NUMBERS + " SELECT checkpoint_dir, number, first_batch_id FROM rd"

DISTINCT_COUNT_SQL = "WITH" + _NUMBERS + r"""
SELECT c.checkpoint_dir, count(rd.number)::BIGINT AS n_distinct
FROM (SELECT DISTINCT checkpoint_dir FROM nb) c LEFT JOIN rd USING (checkpoint_dir)
GROUP BY c.checkpoint_dir"""

DISTINCT_NUMBER_BOUNDS_SQL = "WITH" + _NUMBERS + r"""
SELECT c.checkpoint_dir, count(rd.number)::BIGINT AS n_distinct, min(rd.number) AS min_number,
       max(rd.number) AS max_number
FROM (SELECT DISTINCT checkpoint_dir FROM nb) c LEFT JOIN rd USING (checkpoint_dir)
GROUP BY c.checkpoint_dir"""

NUMBER_RANGES_SQL = "WITH" + _NUMBERS + r""",
placed AS (
  SELECT checkpoint_dir, number, number::HUGEINT - row_number() OVER (PARTITION BY checkpoint_dir ORDER BY number) AS distance
  FROM rd
),
ranges AS (
  SELECT checkpoint_dir, min(number) AS first_number, max(number) AS last_number FROM placed GROUP BY checkpoint_dir, distance
)
SELECT *, (lead(first_number) OVER (PARTITION BY checkpoint_dir ORDER BY first_number)::HUGEINT - last_number - 1)::DECIMAL(20, 0) AS n_missing
FROM ranges"""

DISTINCT_NUMBERS_JOB_SQL = "WITH" + _NUMBERS + r""",
seen AS (
  SELECT b.batch_id, count(DISTINCT n.number)::BIGINT AS n_distinct
  FROM nb b LEFT JOIN nums n
    ON n.checkpoint_dir = b.checkpoint_dir
   AND (n.batch_time < b.batch_time OR (n.batch_time = b.batch_time AND n.batch_id <= b.batch_id))
  GROUP BY b.batch_id
)
SELECT nb.batch_id, nb.checkpoint_dir, nb.batch_time, seen.n_distinct, seen.n_distinct = 0 AS is_empty
FROM nb JOIN seen USING (batch_id)"""

DISTINCT_NUMBERS_PER_RUN_SQL = "WITH" + _NUMBERS + r""",
seen AS (
  SELECT b.batch_id, count(DISTINCT n.number)::BIGINT AS n_distinct
  FROM nb b LEFT JOIN nums n
    ON n.run_id = b.run_id
   AND (n.batch_time < b.batch_time OR (n.batch_time = b.batch_time AND n.batch_id <= b.batch_id))
  GROUP BY b.batch_id
)
SELECT nb.batch_id, nb.run_id, seen.n_distinct, seen.n_distinct = 0 AS is_empty
FROM nb JOIN seen USING (batch_id)"""

NEW_NUMBERS_PER_BATCH_SQL = "WITH" + _NUMBERS + r""",
inb AS (SELECT DISTINCT checkpoint_dir, batch_id, number FROM nums)
SELECT nb.batch_id,
       count(inb.number) FILTER (WHERE rd.first_batch_id = nb.batch_id)::BIGINT AS n_new,
       count(inb.number) FILTER (WHERE rd.first_batch_id <> nb.batch_id)::BIGINT AS n_seen
FROM nb LEFT JOIN inb USING (batch_id) LEFT JOIN rd ON rd.checkpoint_dir = inb.checkpoint_dir AND rd.number = inb.number
GROUP BY nb.batch_id"""

SORTED_DISTINCT_SQL = "WITH" + _NUMBERS + r"""
SELECT checkpoint_dir, row_number() OVER (PARTITION BY checkpoint_dir ORDER BY number)::BIGINT AS position, number
FROM rd"""

DISTINCT_STATE_AT_STOP_SQL = "WITH" + _NUMBERS + r""",
last AS (
  SELECT run_id, checkpoint_dir, last(batch_id ORDER BY batch_time, batch_id) AS last_batch_id,
         max(batch_time) AS last_time
  FROM nb GROUP BY run_id, checkpoint_dir
)
SELECT l.run_id, l.checkpoint_dir, l.last_batch_id, count(DISTINCT n.number)::BIGINT AS n_distinct
FROM last l LEFT JOIN nums n
  ON n.checkpoint_dir = l.checkpoint_dir
 AND (n.batch_time < l.last_time OR (n.batch_time = l.last_time AND n.batch_id <= l.last_batch_id))
GROUP BY ALL"""

REJECTED_TOKEN_TOTALS_SQL = "WITH" + _NUMBERS + r"""
SELECT nb.checkpoint_dir, toks.token, count(*)::BIGINT AS n,
       first(nb.batch_id ORDER BY nb.batch_time, nb.batch_id) AS first_batch_id
FROM toks JOIN nb USING (batch_id)
WHERE toks.number IS NULL
GROUP BY nb.checkpoint_dir, toks.token"""

DISTINCT_ROLLUP_SQL = "WITH" + _NUMBERS + r""",
received AS (
  SELECT argv[1] AS host, CAST(nums.batch_time AS DATE) AS day, number
  FROM nums JOIN job_runs USING (run_id)
  WHERE len(argv) >= 4
    AND len(list_filter(argv[2:4], lambda a: regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS INTEGER) IS NOT NULL)) = 3
)
SELECT 'host_day' AS level, host, day, count(DISTINCT number) AS n_distinct FROM received GROUP BY host, day
UNION ALL SELECT 'host', host, NULL, count(DISTINCT number) FROM received GROUP BY host
UNION ALL SELECT 'day', NULL, day, count(DISTINCT number) FROM received GROUP BY day
UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT number) FROM received HAVING count(*) > 0"""

# ---------------------------------------------------------------- posts

KEYWORD_LIST_PARSE_SQL = "WITH" + _WORDS + " SELECT run_id, unnest(kws) AS keyword FROM kw"

KEYWORD_FILTER_SQL = "WITH" + _WORDS + " SELECT run_id, batch_id, status_id FROM posts"

KEYWORD_HITS_SQL = "WITH" + _WORDS + r""",
pairs AS (SELECT run_id, unnest(kws) AS keyword FROM kw),
hits AS (
  SELECT p.run_id, p.keyword, count(*) AS n
  FROM tweets t JOIN wb USING (batch_id) JOIN pairs p ON p.run_id = wb.run_id
  WHERE t.text IS NOT NULL AND regexp_matches(lower(t.text),
        '(^|[^\p{L}\p{N}_])' || regexp_escape(p.keyword) || '($|[^\p{L}\p{N}_])')
  GROUP BY ALL
)
SELECT pairs.run_id, pairs.keyword, coalesce(hits.n, 0)::BIGINT AS n_posts
FROM pairs LEFT JOIN hits USING (run_id, keyword)"""

DROP_BLANK_SQL = r"""
SELECT status_id, batch_id, pos, word FROM (
  SELECT status_id, batch_id, unnest(generate_series(0, len(t) - 1))::INTEGER AS pos, unnest(t) AS word
  FROM (SELECT status_id, batch_id,
               list_filter(regexp_split_to_array(text, '[\n ]+'), lambda x: x <> '') AS t
        FROM tweets WHERE text IS NOT NULL)
)
WHERE regexp_matches(word, '[^\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')"""

POST_QUARANTINE_SQL = "WITH" + _BATCHES + r"""
SELECT t.status_id, t.batch_id,
       CASE WHEN cb.batch_id IS NULL THEN 'unknown_batch'
            WHEN cb.job IS DISTINCT FROM 'top_words' THEN 'wrong_job'
            WHEN t.text IS NULL THEN 'null_text'
            ELSE 'blank_text' END AS reason
FROM tweets t LEFT JOIN cb USING (batch_id)
WHERE cb.batch_id IS NULL OR cb.job IS DISTINCT FROM 'top_words' OR t.text IS NULL
   OR NOT regexp_matches(t.text, '[^\n \t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')"""

REDELIVERED_TWEETS_SQL = r"""
SELECT status_id, count(*) AS n_deliveries, count(DISTINCT batch_id) AS n_batches,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM tweets GROUP BY status_id HAVING count(*) > 1"""

MATCHING_POSTS_PER_BATCH_SQL = "WITH" + _WORDS + r""",
delivered AS (SELECT batch_id, count(*) AS n_posts FROM tweets GROUP BY batch_id),
kept AS (SELECT batch_id, count(*) AS n_matching FROM posts GROUP BY batch_id),
nw AS (SELECT batch_id, count(*) AS n_words FROM words GROUP BY batch_id)
SELECT wb.batch_id, coalesce(n_posts, 0)::BIGINT AS n_posts, coalesce(n_matching, 0)::BIGINT AS n_matching,
       coalesce(n_words, 0)::BIGINT AS n_words
FROM wb LEFT JOIN delivered USING (batch_id) LEFT JOIN kept USING (batch_id) LEFT JOIN nw USING (batch_id)"""

BATCH_WORD_COUNTS_SQL = "WITH" + _WORDS + " SELECT batch_id, word, n FROM bwc"

RUNNING_WORD_COUNTS_SQL = "WITH" + _WORDS + r"""
SELECT checkpoint_dir, batch_id, word,
       sum(n) OVER (PARTITION BY checkpoint_dir, word ORDER BY batch_time, batch_id)::BIGINT AS n
FROM bwc"""

WORD_TOTALS_MERGE_SQL = "WITH" + _WORDS + r"""
SELECT checkpoint_dir, word, sum(n)::BIGINT AS n, last(batch_id ORDER BY batch_time, batch_id) AS last_batch_id
FROM bwc GROUP BY checkpoint_dir, word"""

RUNNING_WORD_COUNTS_STREAM_SQL = "WITH" + _WORDS + r"""
SELECT checkpoint_dir, word, sum(n)::BIGINT AS n FROM bwc GROUP BY checkpoint_dir, word"""


def _top_k_sql(k: int) -> str:
    return "WITH" + _WORDS + rf""",
tot AS (SELECT checkpoint_dir, word, sum(n)::BIGINT AS n FROM bwc GROUP BY ALL)
SELECT checkpoint_dir, rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY checkpoint_dir ORDER BY n DESC, word COLLATE "binary")::BIGINT AS rank
  FROM tot)
WHERE rank <= {k}"""


TOP_K_WORDS_SQL = _top_k_sql(5)

TOP_TEN_WORDS_SQL = _top_k_sql(10)

TOP_WORDS_ALL_POSTS_SQL = r"""
WITH w AS (
  SELECT unnest(regexp_split_to_array(text, '[\n ]+')) AS word FROM tweets WHERE text IS NOT NULL
), tot AS (
  SELECT word, count(*)::BIGINT AS n FROM w
  WHERE regexp_matches(word, '[^\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
  GROUP BY word
)
SELECT rank, word, n FROM (SELECT *, row_number() OVER (ORDER BY n DESC, word)::BIGINT AS rank FROM tot)
WHERE rank <= 5"""


def _top_words_history_sql(key: str) -> str:
    """Brute force: for every batch, the totals over all earlier batches of the same key."""
    return "WITH" + _WORDS + rf""",
hb AS (SELECT * FROM wb),
kbwc AS (SELECT w.{key} AS k, w.batch_id, w.batch_time, w.word, count(*) AS n FROM words w GROUP BY ALL),
tot AS (
  SELECT hb.batch_id, x.word, sum(x.n)::BIGINT AS n
  FROM hb JOIN kbwc x ON x.k = hb.{key}
   AND (x.batch_time < hb.batch_time OR (x.batch_time = hb.batch_time AND x.batch_id <= hb.batch_id))
  GROUP BY ALL
),
ranked AS (
  SELECT batch_id, word, n,
         row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, word COLLATE "binary")::BIGINT AS rank
  FROM tot
)
SELECT hb.batch_id, hb.{key}, r.batch_id IS NULL AS is_empty, r.rank, r.word, r.n
FROM hb LEFT JOIN (SELECT * FROM ranked WHERE rank <= 5) r USING (batch_id)"""


TOP_WORDS_JOB_SQL = _top_words_history_sql("checkpoint_dir")

TOP_WORDS_PER_RUN_SQL = _top_words_history_sql("run_id")

TOP_WORDS_STATE_AT_STOP_SQL = "WITH" + _WORDS + r""",
last AS (
  SELECT run_id, checkpoint_dir, last(batch_id ORDER BY batch_time, batch_id) AS last_id, max(batch_time) AS last_time
  FROM wb GROUP BY ALL
),
tot AS (
  SELECT l.run_id, b.word, sum(b.n)::BIGINT AS n
  FROM last l JOIN bwc b ON b.checkpoint_dir = l.checkpoint_dir
   AND (b.batch_time < l.last_time OR (b.batch_time = l.last_time AND b.batch_id <= l.last_id))
  GROUP BY ALL
)
SELECT run_id, rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, word COLLATE "binary")::BIGINT AS rank FROM tot)
WHERE rank <= 5"""

WORD_FIRST_SEEN_SQL = "WITH" + _WORDS + r"""
SELECT checkpoint_dir, word, first(batch_id ORDER BY batch_time, batch_id) AS first_batch_id
FROM bwc GROUP BY checkpoint_dir, word"""

VOCABULARY_SIZE_HISTORY_SQL = "WITH" + _WORDS + r"""
SELECT wb.batch_id, coalesce(sum(b.n), 0)::BIGINT AS n_words, count(DISTINCT b.word)::BIGINT AS n_distinct_words
FROM wb LEFT JOIN bwc b ON b.checkpoint_dir = wb.checkpoint_dir
 AND (b.batch_time < wb.batch_time OR (b.batch_time = wb.batch_time AND b.batch_id <= wb.batch_id))
GROUP BY wb.batch_id"""

EXACTLY_ONCE_WORD_COUNTS_SQL = "WITH" + _WORDS + r""",
once AS (
  SELECT checkpoint_dir, status_id,
         first(text ORDER BY received_at, batch_id, text) AS text
  FROM posts GROUP BY checkpoint_dir, status_id
),
ow AS (
  SELECT checkpoint_dir, unnest(regexp_split_to_array(text, '[\n ]+')) AS word FROM once WHERE text IS NOT NULL
)
SELECT checkpoint_dir, word, count(*)::BIGINT AS n FROM ow
WHERE regexp_matches(word, '[^\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
GROUP BY checkpoint_dir, word"""

EXACTLY_ONCE_TOP_WORDS_SQL = "WITH c AS (" + EXACTLY_ONCE_WORD_COUNTS_SQL + r""")
SELECT checkpoint_dir, rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY checkpoint_dir ORDER BY n DESC, word COLLATE "binary")::BIGINT AS rank
  FROM c)
WHERE rank <= 5"""

TOP_AUTHORS_SQL = "WITH" + _WORDS + r""",
pa AS (SELECT checkpoint_dir, user_id, count(*) AS n FROM posts GROUP BY ALL)
SELECT checkpoint_dir, rank, user_id, screen_name, n::BIGINT AS n_posts, n / total AS share FROM (
  SELECT pa.*, sum(n) OVER (PARTITION BY checkpoint_dir) AS total,
         row_number() OVER (PARTITION BY checkpoint_dir ORDER BY n DESC, user_id)::BIGINT AS rank
  FROM pa)
LEFT JOIN accounts a USING (user_id)
WHERE rank <= 5"""

DISTINCTIVE_WORDS_SQL = "WITH" + _WORDS + r""",
delivered AS (
  SELECT wb.checkpoint_dir, t.text, 0 AS kept FROM tweets t JOIN wb USING (batch_id)
  UNION ALL SELECT checkpoint_dir, text, 1 FROM posts
),
sizes AS (
  SELECT checkpoint_dir, sum(kept)::DOUBLE AS ka, (count(*) - 2 * sum(kept))::DOUBLE AS kb FROM delivered GROUP BY ALL
),
held AS (
  SELECT checkpoint_dir, kept, unnest(list_distinct(regexp_split_to_array(text, '[\n ]+'))) AS word
  FROM delivered WHERE text IS NOT NULL
),
counts AS (
  SELECT checkpoint_dir, word, sum(kept)::BIGINT AS n_matching, (count(*) - 2 * sum(kept))::BIGINT AS n_other
  FROM held
  WHERE regexp_matches(word, '[^\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
  GROUP BY ALL
)
SELECT checkpoint_dir, word, n_matching, n_other,
       (ka + kb) * (n_matching * kb - n_other * ka) * (n_matching * kb - n_other * ka)
         / (ka * kb * (n_matching + n_other) * (ka + kb - n_matching - n_other)) AS score
FROM counts JOIN sizes USING (checkpoint_dir)
WHERE ka > 0 AND kb > 0 AND n_matching * kb > n_other * ka"""

TRENDING_HASHTAGS_SQL = "WITH" + _WORDS + r""",
tags AS (
  SELECT checkpoint_dir, status_id, received_at, lower(unnest(hashtags)) AS tag FROM posts
),
counts AS (
  SELECT checkpoint_dir, tag, count(DISTINCT status_id) AS n,
         to_timestamp((epoch_us(received_at) // 10000000 + step) * 10) AS window_end
  FROM tags, range(1, 7) s(step)
  WHERE tag <> '' GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY checkpoint_dir, window_end ORDER BY n DESC, tag) AS rank
FROM counts QUALIFY rank <= 5"""

# Lists every pair of posts of a thread, so it suits small tables only.
CONVERSATION_THREADS_SQL = r"""
WITH RECURSIVE named AS (
  SELECT status_id AS a, unnest([reply_to_status_id, retweet_of_status_id]) AS b FROM tweets
),
links AS (SELECT a, b FROM named WHERE b IS NOT NULL UNION SELECT b, a FROM named WHERE b IS NOT NULL),
reached AS (
  SELECT DISTINCT status_id, status_id AS other FROM tweets
  UNION SELECT r.status_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
threads AS (SELECT status_id, min(other) AS thread_id FROM reached GROUP BY status_id)
SELECT status_id, thread_id, count(*) OVER (PARTITION BY thread_id) AS n_posts FROM threads"""

POST_STREAM_SQL = "SELECT status_id, batch_id, text FROM tweets"

MATCHING_POSTS_STREAM_SQL = "WITH" + _WORDS + " SELECT run_id, batch_id, status_id, text FROM posts"

# ---------------------------------------------------------------- runs and batches

RUN_ARGUMENTS_SQL = r"""
WITH a AS (
  SELECT run_id, job, argv, len(argv) AS n,
         CASE WHEN regexp_full_match(argv[1], '[+-]?[0-9]+') THEN TRY_CAST(argv[1] AS INTEGER) END AS i1,
         CASE WHEN regexp_full_match(argv[2], '[+-]?[0-9]+') THEN TRY_CAST(argv[2] AS INTEGER) END AS i2,
         CASE WHEN regexp_full_match(argv[3], '[+-]?[0-9]+') THEN TRY_CAST(argv[3] AS INTEGER) END AS i3,
         CASE WHEN regexp_full_match(argv[4], '[+-]?[0-9]+') THEN TRY_CAST(argv[4] AS INTEGER) END AS i4
  FROM job_runs
), v AS (
  SELECT *, coalesce(CASE job
      WHEN 'distinct_numbers' THEN n >= 4 AND i2 IS NOT NULL AND i3 IS NOT NULL AND i4 IS NOT NULL
      WHEN 'top_words' THEN n >= 2 AND i1 IS NOT NULL AND i2 IS NOT NULL END, false) AS valid
  FROM a
)
SELECT run_id, job, valid,
       CASE WHEN valid AND job = 'distinct_numbers' THEN argv[1] END AS host,
       CASE WHEN valid AND job = 'distinct_numbers' THEN i2 END AS port,
       CASE WHEN valid THEN CASE job WHEN 'distinct_numbers' THEN i3 ELSE i1 END END AS batch_ms,
       CASE WHEN valid THEN CASE job WHEN 'distinct_numbers' THEN i4 ELSE i2 END END AS sleep_ms,
       CASE WHEN valid AND job = 'top_words' THEN argv[3] END AS keywords
FROM v"""

CHECKPOINT_CHAINS_SQL = r"""
WITH nb AS (SELECT run_id, count(*) AS n FROM micro_batches GROUP BY run_id),
r AS (SELECT j.*, coalesce(nb.n, 0)::BIGINT AS n_batches FROM job_runs j LEFT JOIN nb USING (run_id))
SELECT r.run_id, r.checkpoint_dir,
       (SELECT count(*) FROM r e WHERE e.job = r.job AND e.checkpoint_dir = r.checkpoint_dir
          AND (e.started_at < r.started_at OR (e.started_at = r.started_at AND e.run_id < r.run_id)))::INTEGER AS chain_pos,
       (SELECT last(e.run_id ORDER BY e.started_at, e.run_id) FROM r e WHERE e.job = r.job
          AND e.checkpoint_dir = r.checkpoint_dir
          AND (e.started_at < r.started_at OR (e.started_at = r.started_at AND e.run_id < r.run_id))) AS previous_run_id,
       EXISTS (SELECT 1 FROM r e WHERE e.job = r.job AND e.checkpoint_dir = r.checkpoint_dir AND e.n_batches > 0
          AND (e.started_at < r.started_at OR (e.started_at = r.started_at AND e.run_id < r.run_id))) AS resumed,
       r.n_batches
FROM r"""

_RECORDS = _BATCHES + r""",
rec AS (
  SELECT cb.*, coalesce(CASE cb.job WHEN 'distinct_numbers' THEN fl.n WHEN 'top_words' THEN tw.n END, 0)::BIGINT AS n_records
  FROM cb
  LEFT JOIN (SELECT batch_id, count(*) AS n FROM feed_lines GROUP BY batch_id) fl USING (batch_id)
  LEFT JOIN (SELECT batch_id, count(*) AS n FROM tweets GROUP BY batch_id) tw USING (batch_id)
)"""

RUN_SUMMARY_SQL = "WITH" + _RECORDS + r"""
SELECT j.run_id, j.job, count(rec.batch_id)::BIGINT AS n_batches,
       count(rec.batch_id) FILTER (WHERE rec.n_records = 0)::BIGINT AS n_idle_batches,
       coalesce(sum(rec.n_records), 0)::BIGINT AS n_records,
       min(rec.batch_time) AS first_batch_time, max(rec.batch_time) AS last_batch_time
FROM job_runs j LEFT JOIN rec USING (run_id)
GROUP BY j.run_id, j.job"""

_STATE = _RECORDS + "," + _TOKENS.strip() + r""",
has_state AS (
  SELECT DISTINCT cb.batch_id FROM toks JOIN cb USING (batch_id)
  WHERE cb.job = 'distinct_numbers' AND toks.number IS NOT NULL
),
""" + _WORD_CTES.strip() + r""",
flags AS (
  SELECT b.batch_id,
         NOT EXISTS (
           SELECT 1 FROM cb e
           WHERE e.job = b.job AND e.checkpoint_dir = b.checkpoint_dir
             AND (e.batch_time < b.batch_time OR (e.batch_time = b.batch_time AND e.batch_id <= b.batch_id))
             AND (e.batch_id IN (SELECT batch_id FROM has_state) OR e.batch_id IN (SELECT batch_id FROM bwc))
         ) AS is_empty
  FROM cb b
)"""

EMPTY_STATE_SQL = "WITH" + _STATE + " SELECT cb.batch_id, cb.job, flags.is_empty FROM cb JOIN flags USING (batch_id)"

BATCH_REPORT_SQL = "WITH" + _STATE + r"""
SELECT rec.batch_id, rec.run_id, rec.job, rec.n_records, flags.is_empty FROM rec JOIN flags USING (batch_id)"""
