"""Check every query that has a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import pytest

from tests.support.compare import assert_matches_sql
from ticketlake.queries import (
    exports,
    exports_sql,
    indexing,
    indexing_sql,
    messages,
    messages_sql,
    request_log,
    request_log_sql,
    retrieval,
    retrieval_sql,
    runs,
    runs_sql,
    zones,
    zones_sql,
)

QUERIES_AND_SQL = [
    (exports.normalize_timestamps, exports_sql.NORMALIZED_TIMESTAMPS),
    (exports.category_mapping_report, exports_sql.CATEGORY_MAPPING),
    (exports.first_tickets, exports_sql.FIRST_TICKETS),
    (exports.export_id_conflicts, exports_sql.ID_CONFLICTS),
    (exports.stage_counts, exports_sql.STAGE_COUNTS),
    (messages.validate_tickets, messages_sql.VALIDATION_RESULTS),
    (messages.validation_rule_report, messages_sql.RULE_COUNTS),
    (messages.dead_letter_summary, messages_sql.REJECTS_BY_DAY),
    (messages.message_lateness, messages_sql.LATE_MESSAGES),
    (messages.replay_dead_letters, messages_sql.REPLAYED_DEAD_LETTERS),
    (zones.load_bronze_strict, zones_sql.STRICT_LOAD),
    (zones.upsert_silver, zones_sql.MERGED_SILVER),
    (zones.upsert_gold, zones_sql.MERGED_GOLD),
    (zones.erase_customer, zones_sql.ERASED_ROWS),
    (zones.quality_gate, zones_sql.QUALITY_REPORT),
    (zones.silver_quarantine, zones_sql.QUARANTINED_ROWS),
    (zones.check_created_at, zones_sql.DATE_CHECKS),
    (zones.dedup_tickets, zones_sql.LATEST_VERSIONS),
    (zones.silver_change_feed, zones_sql.CHANGE_FEED),
    (zones.ticket_history, zones_sql.VERSION_HISTORY),
    (zones.compact_bronze, zones_sql.DISTINCT_VERSIONS),
    (zones.zone_reconciliation, zones_sql.RECONCILIATION),
    (zones.ticket_volume, zones_sql.MONTHLY_VOLUME),
    (runs.stage_runs, runs_sql.STAGE_RUNS),
    (runs.stage_health, runs_sql.DAILY_HEALTH),
    (runs.stage_outages, runs_sql.OUTAGES),
    (runs.gate_bypass_audit, runs_sql.GATE_BYPASSES),
    (runs.index_freshness, runs_sql.INDEX_FRESHNESS),
    (indexing.split_sentences, indexing_sql.SENTENCES),
    (indexing.chunk_tickets, indexing_sql.CHUNKS),
    (indexing.chunk_settings_report, indexing_sql.CHUNK_SETTINGS),
    (indexing.normalize_vectors, indexing_sql.UNIT_VECTORS),
    (indexing.update_index, indexing_sql.INDEX_CHANGES),
    (indexing.bm25_index, indexing_sql.TERM_STATISTICS),
    (indexing.bm25_postings, indexing_sql.POSTINGS),
    (retrieval.bm25_search, retrieval_sql.KEYWORD_TOP_TEN),
    (retrieval.vector_search, retrieval_sql.VECTOR_TOP_TEN),
    (retrieval.hybrid_search, retrieval_sql.HYBRID_TOP_TEN),
    (retrieval.similarity_join, retrieval_sql.SIMILAR_TICKETS),
    (retrieval.filtered_ticket_search, retrieval_sql.NEAREST_TICKETS_IN_CATEGORY),
    (retrieval.retrieve_passages, retrieval_sql.RERANKED_TOP_FIVE),
    (retrieval.score_judged_pairs, retrieval_sql.JUDGED_PAIR_SCORES),
    (retrieval.retrieval_quality, retrieval_sql.RETRIEVAL_QUALITY),
    (retrieval.fusion_settings_report, retrieval_sql.FUSION_SETTINGS),
    (retrieval.pairs_to_grade, retrieval_sql.UNGRADED_HITS),
    (request_log.rank_hits, request_log_sql.RANKED_HITS),
    (request_log.rank_fusion, request_log_sql.FUSED_HITS),
    (request_log.retriever_agreement, request_log_sql.RETRIEVER_AGREEMENT),
    (request_log.rerank_pairs, request_log_sql.RERANKED_CANDIDATES),
    (request_log.rating_prompts, request_log_sql.RATING_PROMPTS),
    (request_log.rerank_by_rating, request_log_sql.TOP_RATED_CANDIDATES),
    (request_log.rating_health, request_log_sql.RATING_HEALTH),
    (request_log.repeated_questions, request_log_sql.REPEATED_QUESTIONS),
    (request_log.grounded_prompts, request_log_sql.GROUNDED_PROMPTS),
    (request_log.citation_audit, request_log_sql.CITATION_AUDIT),
    (request_log.source_usage, request_log_sql.SOURCE_USAGE),
    (request_log.related_ticket_groups, request_log_sql.CO_CITATION_GROUPS),
    (request_log.unknown_question_terms, request_log_sql.UNKNOWN_TERMS),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)
def test_query_matches_sql(spark, any_dir, query, sql):
    assert_matches_sql(query(spark, any_dir), sql, any_dir)
