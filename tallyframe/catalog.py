"""Every query of the library by name, for the command line and the test suite.

Each entry takes (spark, tables_dir), reads the Parquet tables it needs from that folder and
returns the result DataFrame. Feed queries first bring their streaming job up to date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import approx, ballots, corpus, drafts, feed, graph, incremental, offices, pairs, vocabulary, words

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "word_count": words.word_count,
    "ranked_words": words.ranked_words,
    "ranked_pairs": pairs.ranked_pairs,
    "read_text_lines": words.read_text_lines,
    "raw_tokens": words.raw_tokens,
    "normalized_tokens": words.normalized_tokens,
    "line_pairs": pairs.line_pairs,
    "ballot_quarantine": ballots.ballot_quarantine,
    "ballot_fields": ballots.ballot_fields,
    "district_totals": ballots.district_totals,
    "district_mean": ballots.district_mean,
    "district_totals_checked": ballots.district_totals_checked,
    "district_mean_checked": ballots.district_mean_checked,
    "district_totals_by_file": ballots.district_totals_by_file,
    "district_row_stats": ballots.district_row_stats,
    "district_share": ballots.district_share,
    "district_ranking": ballots.district_ranking,
    "district_code_variants": ballots.district_code_variants,
    "quoted_ballot_rows": ballots.quoted_ballot_rows,
    "ballot_file_profile": ballots.ballot_file_profile,
    "approx_people_quantiles": ballots.approx_people_quantiles,
    "write_totals_text": ballots.write_totals_text,
    "word_count_per_file": vocabulary.word_count_per_file,
    "document_frequency": vocabulary.document_frequency,
    "tf_idf": vocabulary.tf_idf,
    "top_words": vocabulary.top_words,
    "top_words_per_dir": vocabulary.top_words_per_dir,
    "hapax_words": vocabulary.hapax_words,
    "word_variants": vocabulary.word_variants,
    "word_length_histogram": vocabulary.word_length_histogram,
    "daily_word_trend": vocabulary.daily_word_trend,
    "new_words_by_day": vocabulary.new_words_by_day,
    "dir_word_contrast": vocabulary.dir_word_contrast,
    "ordered_pairs": pairs.ordered_pairs,
    "top_pairs": pairs.top_pairs,
    "pair_association": pairs.pair_association,
    "pair_neighbors": pairs.pair_neighbors,
    "corpus_summary": corpus.corpus_summary,
    "line_length_histogram": corpus.line_length_histogram,
    "cut_line_report": corpus.cut_line_report,
    "file_format_profile": corpus.file_format_profile,
    "duplicate_files": corpus.duplicate_files,
    "feed_dedup": feed.feed_dedup,
    "streaming_word_count": feed.streaming_word_count,
    "streaming_ranked_words": feed.streaming_ranked_words,
    "streaming_ranked_pairs": feed.streaming_ranked_pairs,
    "windowed_word_count": feed.windowed_word_count,
    "windowed_word_count_watermark": feed.windowed_word_count_watermark,
    "late_feed_rows": feed.late_feed_rows,
    "feed_source_gaps": feed.feed_source_gaps,
    "feed_sessions": feed.feed_sessions,
    "feed_words_per_source": feed.feed_words_per_source,
    "pair_counts_per_file": pairs.pair_counts_per_file,
    "word_totals_merge": incremental.word_totals_merge,
    "incremental_district_totals": incremental.incremental_district_totals,
    "approx_distinct_words": approx.approx_distinct_words,
    "approx_distinct_pairs": approx.approx_distinct_pairs,
    "approx_word_frequencies": approx.approx_word_frequencies,
    "approx_heavy_words": approx.approx_heavy_words,
    "sampled_word_frequencies": approx.sampled_word_frequencies,
    "near_duplicate_files": approx.near_duplicate_files,
    "word_graph_components": graph.word_graph_components,
    "word_rank": graph.word_rank,
    "split_office_lines": offices.split_office_lines,
    "restated_district_totals": offices.restated_district_totals,
    "district_totals_history": offices.district_totals_history,
    "repeated_phrases": drafts.repeated_phrases,
    "draft_lineage": drafts.draft_lineage,
    "phrase_search": drafts.phrase_search,
    "word_typos": vocabulary.word_typos,
    "feed_silence_alerts": feed.feed_silence_alerts,
    "draft_edits": drafts.draft_edits,
    "feed_to_files": feed.feed_to_files,
}
