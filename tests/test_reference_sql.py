"""Every query with reference SQL returns exactly what that SQL returns in DuckDB.

Run over the smallest recorded tables and over the odd copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from rillet import queries as q
from rillet.operators import live_sql
from rillet.operators import reference_sql as sql
from rillet.streaming import replay
from tests.support import diff, duck, spark_rows, sql_rows

CASES = {
    "line_stream": (replay.line_stream, sql.LINE_STREAM_SQL),
    "post_stream": (replay.post_stream, sql.POST_STREAM_SQL),
    "batch_report": (replay.batch_report, sql.BATCH_REPORT_SQL),
    "batch_report_table": (q.batch_report_table, sql.BATCH_REPORT_SQL),
    "distinct_numbers_job": (replay.distinct_numbers_job, sql.DISTINCT_NUMBERS_JOB_SQL),
    "distinct_history": (q.distinct_history, sql.DISTINCT_NUMBERS_JOB_SQL),
    "top_words_job": (replay.top_words_job, sql.TOP_WORDS_JOB_SQL),
    "top_words_history": (q.top_words_history, sql.TOP_WORDS_JOB_SQL),
    "line_stream_table": (q.line_stream_table, sql.LINE_STREAM_SQL),
    "tokenize": (q.tokenize, sql.TOKENIZE_SQL),
    "parse_long": (q.parse_long, sql.PARSE_LONG_SQL),
    "valid_long_filter": (q.valid_long_filter, sql.VALID_LONG_FILTER_SQL),
    "rejected_tokens": (q.rejected_tokens, sql.REJECTED_TOKENS_SQL),
    "line_quarantine": (q.line_quarantine, sql.LINE_QUARANTINE_SQL),
    "redelivered_lines": (q.redelivered_lines, sql.REDELIVERED_LINES_SQL),
    "token_outcomes_per_batch": (q.token_outcomes_per_batch, sql.TOKEN_OUTCOMES_PER_BATCH_SQL),
    "rejected_token_totals": (q.rejected_token_totals, sql.REJECTED_TOKEN_TOTALS_SQL),
    "running_distinct": (q.running_distinct, sql.RUNNING_DISTINCT_SQL),
    "distinct_count": (q.distinct_count, sql.DISTINCT_COUNT_SQL),
    "distinct_number_bounds": (q.distinct_number_bounds, sql.DISTINCT_NUMBER_BOUNDS_SQL),
    "sorted_distinct": (q.sorted_distinct, sql.SORTED_DISTINCT_SQL),
    "new_numbers_per_batch": (q.new_numbers_per_batch, sql.NEW_NUMBERS_PER_BATCH_SQL),
    "distinct_numbers_per_run": (q.distinct_numbers_per_run, sql.DISTINCT_NUMBERS_PER_RUN_SQL),
    "distinct_state_at_stop": (q.distinct_state_at_stop, sql.DISTINCT_STATE_AT_STOP_SQL),
    "distinct_numbers_merge": (replay.distinct_numbers_merge, sql.RUNNING_DISTINCT_SQL),
    "distinct_count_stream": (replay.distinct_count_stream, sql.DISTINCT_COUNT_SQL),
    "new_numbers_stream": (replay.new_numbers_stream, sql.RUNNING_DISTINCT_SQL),
    "rejected_tokens_stream": (replay.rejected_tokens_stream, sql.REJECTED_TOKENS_SQL),
    "keyword_list_parse": (q.keyword_list_parse, sql.KEYWORD_LIST_PARSE_SQL),
    "keyword_filter": (q.keyword_filter, sql.KEYWORD_FILTER_SQL),
    "keyword_hits": (q.keyword_hits, sql.KEYWORD_HITS_SQL),
    "drop_blank": (q.drop_blank, sql.DROP_BLANK_SQL),
    "post_quarantine": (q.post_quarantine, sql.POST_QUARANTINE_SQL),
    "redelivered_tweets": (q.redelivered_tweets, sql.REDELIVERED_TWEETS_SQL),
    "matching_posts_per_batch": (q.matching_posts_per_batch, sql.MATCHING_POSTS_PER_BATCH_SQL),
    "matching_posts_stream": (replay.matching_posts_stream, sql.MATCHING_POSTS_STREAM_SQL),
    "batch_word_counts": (q.batch_word_counts, sql.BATCH_WORD_COUNTS_SQL),
    "running_word_counts": (q.running_word_counts, sql.RUNNING_WORD_COUNTS_SQL),
    "word_totals": (q.word_totals, sql.WORD_TOTALS_MERGE_SQL),
    "word_totals_merge": (replay.word_totals_merge, sql.WORD_TOTALS_MERGE_SQL),
    "running_word_counts_stream": (replay.running_word_counts_stream, sql.RUNNING_WORD_COUNTS_STREAM_SQL),
    "top_k_words": (q.top_k_words, sql.TOP_K_WORDS_SQL),
    "top_ten_words": (q.top_ten_words, sql.TOP_TEN_WORDS_SQL),
    "top_words_all_posts": (q.top_words_all_posts, sql.TOP_WORDS_ALL_POSTS_SQL),
    "top_k_words_stream": (replay.top_k_words_stream, sql.TOP_K_WORDS_SQL),
    "top_words_per_run": (q.top_words_per_run, sql.TOP_WORDS_PER_RUN_SQL),
    "top_words_state_at_stop": (q.top_words_state_at_stop, sql.TOP_WORDS_STATE_AT_STOP_SQL),
    "word_first_seen": (q.word_first_seen, sql.WORD_FIRST_SEEN_SQL),
    "vocabulary_size_history": (q.vocabulary_size_history, sql.VOCABULARY_SIZE_HISTORY_SQL),
    "exactly_once_word_counts": (q.exactly_once_word_counts, sql.EXACTLY_ONCE_WORD_COUNTS_SQL),
    "exactly_once_top_words": (q.exactly_once_top_words, sql.EXACTLY_ONCE_TOP_WORDS_SQL),
    "run_arguments": (q.run_arguments, sql.RUN_ARGUMENTS_SQL),
    "checkpoint_chains": (q.checkpoint_chains, sql.CHECKPOINT_CHAINS_SQL),
    "run_summary": (q.run_summary, sql.RUN_SUMMARY_SQL),
    "empty_state": (q.empty_state, sql.EMPTY_STATE_SQL),
    "distinct_rollup": (q.distinct_rollup, sql.DISTINCT_ROLLUP_SQL),
    "number_ranges": (q.number_ranges, sql.NUMBER_RANGES_SQL),
    "distinctive_words": (q.distinctive_words, sql.DISTINCTIVE_WORDS_SQL),
    "trending_hashtags_job": (replay.trending_hashtags_job, sql.TRENDING_HASHTAGS_SQL),
    "conversation_threads": (q.conversation_threads, sql.CONVERSATION_THREADS_SQL),
    "live_distinct_numbers_job": (replay.live_distinct_numbers_job, live_sql.LIVE_DISTINCT_NUMBERS_SQL),
    "live_top_words_job": (replay.live_top_words_job, live_sql.LIVE_TOP_WORDS_SQL),
    "top_authors": (q.top_authors, sql.TOP_AUTHORS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    fn, text = CASES[name]
    folder = data_dir / scale
    df = fn(spark, str(folder))
    got = spark_rows(df, df.columns)
    want = sql_rows(duck(folder), text, df.columns)
    assert got == want, diff(got, want)
