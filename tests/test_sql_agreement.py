"""Each query equals the DuckDB SQL that states its result, over the same tables.

Runs at the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from support import data_folder, duck, duck_rows, spark_rows
from postlens.plans import archive, posts, reports, snapshots, trending
from postlens.streaming import counts as stream_counts
from postlens.streaming import dedup as stream_dedup
from postlens.streaming import ingest as stream_ingest
from postlens.streaming import rank_history
from postlens.streaming import trending as stream_trending

CASES = {
    "source_counts": (posts.source_counts, posts.SOURCE_COUNTS_SQL),
    "platform_classify": (posts.platform_classify, posts.PLATFORM_CLASSIFY_SQL),
    "platform_counts": (posts.platform_counts, posts.PLATFORM_COUNTS_SQL),
    "word_tokens": (posts.word_tokens, posts.WORD_TOKENS_SQL),
    "word_counts": (posts.word_counts, posts.WORD_COUNTS_SQL),
    "verified_counts": (posts.verified_counts, posts.VERIFIED_COUNTS_SQL),
    "entity_hashtag_counts": (posts.entity_hashtag_counts, posts.ENTITY_HASHTAG_COUNTS_SQL),
    "language_counts": (posts.language_counts, posts.LANGUAGE_COUNTS_SQL),
    "entity_hashtag_explode": (posts.entity_hashtag_explode, posts.ENTITY_HASHTAG_EXPLODE_SQL),
    "text_hashtag_counts": (posts.text_hashtag_counts, posts.TEXT_HASHTAG_COUNTS_SQL),
    "top_words": (posts.top_words, posts.TOP_WORDS_SQL),
    "top_entity_hashtags": (posts.top_entity_hashtags, posts.TOP_ENTITY_HASHTAGS_SQL),
    "top_hashtag_per_language": (posts.top_hashtag_per_language, posts.TOP_HASHTAG_PER_LANGUAGE_SQL),
    "entity_vs_text_hashtags": (posts.entity_vs_text_hashtags, posts.ENTITY_VS_TEXT_HASHTAGS_SQL),
    "word_counts_by_language": (posts.word_counts_by_language, posts.WORD_COUNTS_BY_LANGUAGE_SQL),
    "verified_share_by_platform": (posts.verified_share_by_platform, posts.VERIFIED_SHARE_BY_PLATFORM_SQL),
    "hourly_platform_language_counts": (posts.hourly_platform_language_counts,
                                        posts.HOURLY_PLATFORM_LANGUAGE_COUNTS_SQL),
    "post_report_suite": (reports.post_report_suite, reports.POST_REPORT_SUITE_SQL),
    "ranked_report_lines": (reports.ranked_report_lines, reports.RANKED_REPORT_LINES_SQL),
    "count_report_files": (reports.count_report_files, reports.COUNT_REPORT_FILES_SQL),
    "archive_minute_scan": (archive.archive_minute_scan, archive.ARCHIVE_MINUTE_SCAN_SQL),
    "delete_notice_filter": (archive.delete_notice_filter, archive.DELETE_NOTICE_FILTER_SQL),
    "archive_minute_gaps": (archive.archive_minute_gaps, archive.ARCHIVE_MINUTE_GAPS_SQL),
    "archive_hour_compaction": (archive.archive_hour_compaction, archive.ARCHIVE_HOUR_COMPACTION_SQL),
    "archive_day_sample_compaction": (archive.archive_day_sample_compaction,
                                      archive.ARCHIVE_DAY_SAMPLE_COMPACTION_SQL),
    "archive_full_compaction": (archive.archive_full_compaction, archive.ARCHIVE_FULL_COMPACTION_SQL),
    "hourly_report_history": (archive.hourly_report_history, archive.HOURLY_REPORT_HISTORY_SQL),
    "archive_hour_reports": (archive.archive_hour_reports, archive.ARCHIVE_HOUR_REPORTS_SQL),
    "snapshot_parse": (snapshots.snapshot_parse, snapshots.SNAPSHOT_PARSE_SQL),
    "letter_bucket": (snapshots.letter_bucket, snapshots.LETTER_BUCKET_SQL),
    "snapshot_letter_leaderboard": (snapshots.snapshot_letter_leaderboard, snapshots.SNAPSHOT_LETTER_LEADERBOARD_SQL),
    "leaderboard_csv_lines": (snapshots.leaderboard_csv_lines, snapshots.LEADERBOARD_CSV_LINES_SQL),
    "leaderboard_display_lines": (snapshots.leaderboard_display_lines, snapshots.LEADERBOARD_DISPLAY_LINES_SQL),
    "leaderboard_file_publish": (snapshots.leaderboard_file_publish, snapshots.LEADERBOARD_FILE_PUBLISH_SQL),
    "snapshot_render": (snapshots.snapshot_render, snapshots.SNAPSHOT_RENDER_SQL),
    "archive_path_keys": (trending.archive_path_keys, trending.ARCHIVE_PATH_KEYS_SQL),
    "half_day_label": (trending.half_day_label, trending.HALF_DAY_LABEL_SQL),
    "stream_hashtag_tokens": (trending.stream_hashtag_tokens, trending.STREAM_HASHTAG_TOKENS_SQL),
    "hashtag_pane_counts": (trending.hashtag_pane_counts, trending.HASHTAG_PANE_COUNTS_SQL),
    "sliding_hashtag_counts": (trending.sliding_hashtag_counts, trending.SLIDING_HASHTAG_COUNTS_SQL),
    "window_tag_ranking": (trending.window_tag_ranking, trending.WINDOW_TAG_RANKING_SQL),
    "trending_rank_movers": (trending.trending_rank_movers, trending.TRENDING_RANK_MOVERS_SQL),
    "trending_episodes": (trending.trending_episodes, trending.TRENDING_EPISODES_SQL),
    "distinct_tags_per_window": (trending.distinct_tags_per_window, trending.DISTINCT_TAGS_PER_WINDOW_SQL),
    "emerging_hashtags": (trending.emerging_hashtags, trending.EMERGING_HASHTAGS_SQL),
    "trending_as_of": (trending.trending_as_of, trending.TRENDING_AS_OF_SQL),
    "stream_letter_leaderboard": (trending.stream_letter_leaderboard, trending.STREAM_LETTER_LEADERBOARD_SQL),
    "half_day_snapshot_history": (trending.half_day_snapshot_history, trending.HALF_DAY_SNAPSHOT_HISTORY_SQL),
    "late_row_audit": (trending.late_row_audit, trending.LATE_ROW_AUDIT_SQL),
    "hashtag_cooccurrence_pairs": (posts.hashtag_cooccurrence_pairs, posts.HASHTAG_COOCCURRENCE_PAIRS_SQL),
    "author_profiles": (posts.author_profiles, posts.AUTHOR_PROFILES_SQL),
    "client_app_counts": (posts.client_app_counts, posts.CLIENT_APP_COUNTS_SQL),
    "duplicate_post_cleanup": (posts.duplicate_post_cleanup, posts.DUPLICATE_POST_CLEANUP_SQL),
    "trending_hashtag_stream": (stream_trending.trending_hashtag_stream, stream_trending.TRENDING_HASHTAG_STREAM_SQL),
    "trending_rank_history_stream": (rank_history.trending_rank_history_stream, trending.WINDOW_TAG_RANKING_SQL),
    "trending_window_history": (stream_trending.trending_window_history, trending.SLIDING_HASHTAG_COUNTS_SQL),
    "latest_snapshot_publish": (stream_trending.latest_snapshot_publish, stream_trending.LATEST_SNAPSHOT_PUBLISH_SQL),
    "arrival_stream_ingest": (stream_ingest.arrival_stream_ingest, stream_ingest.ARRIVAL_STREAM_INGEST_SQL),
    "stream_platform_counts": (stream_counts.stream_platform_counts, stream_counts.STREAM_PLATFORM_COUNTS_SQL),
    "stream_word_window_counts": (stream_counts.stream_word_window_counts,
                                  stream_counts.STREAM_WORD_WINDOW_COUNTS_SQL),
    "stream_verified_share": (stream_counts.stream_verified_share, stream_counts.STREAM_VERIFIED_SHARE_SQL),
    "stream_post_dedup": (stream_dedup.stream_post_dedup, stream_dedup.STREAM_POST_DEDUP_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, scale):
    func, sql = CASES[name]
    folder = data_folder(scale)
    columns, expected = duck_rows(duck(folder), sql)
    df = func(spark, folder)
    assert sorted(df.columns) == sorted(columns), (df.columns, columns)
    got = spark_rows(df, columns)
    assert len(got) == len(expected)
    assert got == expected
