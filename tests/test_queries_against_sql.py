"""Each query that SQL can state, on sample tables, on odd rows and on no rows at all."""

import pytest

from tallymill.plans import (
    aggregates,
    audits,
    elements,
    exports,
    models,
    streams,
    upserts,
    vocabulary,
    word_counts,
)
from tests.compare import assert_matches_sql
from tests.support import on_all_tables

SQL_BY_QUERY = {
    word_counts.document_word_counts: word_counts.DOCUMENT_WORD_COUNTS_SQL,
    word_counts.formatted_word_counts: word_counts.FORMATTED_WORD_COUNTS_SQL,
    word_counts.word_count_inline: word_counts.INLINE_WORD_COUNTS_SQL,
    word_counts.blank_line_counter: word_counts.LINE_COUNTERS_SQL,
    word_counts.folder_word_count_export: word_counts.FOLDER_WORD_COUNTS_SQL,
    word_counts.count_and_export_reconciled: word_counts.WORDS_PER_LENGTH_SQL,
    word_counts.merge_archived_counts: word_counts.MERGED_ARCHIVE_SQL,
    elements.tokenize_documents: elements.DOCUMENT_WORDS_SQL,
    elements.nonempty_lines: elements.NONEMPTY_LINES_SQL,
    elements.blank_lines: elements.BLANK_LINES_SQL,
    elements.words_keyed_by_length: elements.WORDS_KEYED_BY_LENGTH_SQL,
    elements.range_double_emit: elements.DOUBLED_RANGES_SQL,
    elements.user_flat_map: elements.LINE_WORDS_SQL,
    elements.user_map: elements.FORMATTED_PAIRS_SQL,
    elements.user_step_chain: elements.KEYED_WORD_COUNTS_SQL,
    aggregates.line_counts: aggregates.LINE_COUNTS_SQL,
    aggregates.sales_total_per_person: aggregates.SALES_PER_PERSON_SQL,
    aggregates.group_values_by_key: aggregates.GROUP_DIGESTS_SQL,
    aggregates.group_values_in_blocks: aggregates.VALUE_BLOCKS_SQL,
    aggregates.combine_lists_per_key: aggregates.MERGED_LISTS_SQL,
    aggregates.combine_hot_key_fanout: aggregates.LENGTH_SUMMARY_SQL,
    aggregates.user_combiner_sales_stats: aggregates.SALES_STATISTICS_SQL,
    aggregates.key_skew_profile: aggregates.KEY_SKEW_SQL,
    aggregates.combine_measured_fanout: aggregates.VALUE_SUMMARY_SQL,
    exports.sharded_text_export: exports.WRITTEN_LINES_SQL,
    exports.shard_template_export: exports.SHARD_SIZES_SQL,
    exports.keyed_export: exports.LINES_PER_KEY_SQL,
    exports.grouped_export: exports.GROUP_LINES_PER_KEY_SQL,
    exports.keyed_export_header_footer: exports.FRAMED_FILES_SQL,
    exports.keyed_export_file_names: exports.KEY_FILE_NAMES_SQL,
    exports.keyed_export_verify: exports.VERIFIED_FILES_SQL,
    exports.keyed_export_rerun: exports.LAST_BATCH_PER_KEY_SQL,
    exports.keyed_export_ordered: exports.ORDERED_LINES_SQL,
    exports.keyed_export_rolling: exports.ROLLING_FILES_SQL,
    exports.packed_files_import: exports.PACKED_LINES_SQL,
    exports.sales_daily_report_export: exports.DAILY_REPORT_LINES_SQL,
    exports.user_sink_commit: exports.KEY_VOLUMES_SQL,
    audits.writer_results_manifest: audits.FINAL_NAMES_SQL,
    audits.staged_files_audit: audits.STAGED_FILE_STATUS_SQL,
    vocabulary.top_words_per_length: vocabulary.TOP_WORDS_SQL,
    vocabulary.word_rank_coverage: vocabulary.WORD_RANKS_SQL,
    vocabulary.vocabulary_growth: vocabulary.VOCABULARY_GROWTH_SQL,
    vocabulary.word_count_drift: vocabulary.WORD_DRIFT_SQL,
    vocabulary.word_frequency_law_fit: vocabulary.POWER_LAW_SQL,
    vocabulary.inverted_index: vocabulary.INVERTED_INDEX_SQL,
    vocabulary.text_search: vocabulary.SEARCH_RESULTS_SQL,
    vocabulary.text_keywords: vocabulary.KEYWORDS_SQL,
    vocabulary.word_concordance: vocabulary.CONCORDANCE_SQL,
    vocabulary.phrase_counts: vocabulary.PHRASE_COUNTS_SQL,
    vocabulary.word_collocations: vocabulary.COLLOCATIONS_SQL,
    models.next_word_model: models.NEXT_WORDS_SQL,
    upserts.word_count_upsert: upserts.DISTINCT_LINE_WORD_COUNTS_SQL,
    upserts.sales_totals_upsert: upserts.CURRENT_SALES_TOTALS_SQL,
    streams.stream_window_word_count: streams.HOURLY_WORD_COUNTS_SQL,
    streams.stream_words_by_length_export: streams.WORDS_BY_LENGTH_SQL,
    streams.stream_sales_totals: streams.DAILY_SALES_TOTALS_SQL,
    streams.stream_blank_line_counter: streams.SLIDING_LINE_COUNTERS_SQL,
    streams.stream_new_words: streams.FIRST_OCCURRENCES_SQL,
    streams.stream_trending_words: streams.TRENDING_WORDS_SQL,
    streams.stream_key_sessions: streams.KEY_SESSIONS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_its_sql(spark, data_dirs, query):
    @on_all_tables
    def compare(spark, data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    compare(spark, data_dirs)
