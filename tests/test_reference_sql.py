"""Every query that has reference SQL returns the same multiset of rows as
that SQL run by DuckDB over the same tables, on the small tables and on the
copy with nulls, repeated rows and repeated keys."""

import pytest

from linkaudit.plans import (
    crosswalk_partner, direct_partner, export, followup, migration, partners, reports, review, validation,
)
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck

CASES = {
    "translate_partner_ids": (partners.translate_partner_ids, partners.TRANSLATE_PARTNER_IDS_SQL),
    "source_overlap": (direct_partner.source_overlap, direct_partner.SOURCE_OVERLAP_SQL),
    "agreed_links": (direct_partner.agreed_links, direct_partner.AGREED_LINKS_SQL),
    "divergent_links": (direct_partner.divergent_links, direct_partner.DIVERGENT_LINKS_SQL),
    "false_nolinks": (direct_partner.false_nolinks, direct_partner.FALSE_NOLINKS_SQL),
    "missed_links": (direct_partner.missed_links, direct_partner.MISSED_LINKS_SQL),
    "agreed_nolinks": (direct_partner.agreed_nolinks, direct_partner.AGREED_NOLINKS_SQL),
    "contested_links": (direct_partner.contested_links, direct_partner.CONTESTED_LINKS_SQL),
    "missed_nolinks": (direct_partner.missed_nolinks, direct_partner.MISSED_NOLINKS_SQL),
    "ignored_manual": (direct_partner.ignored_manual, direct_partner.IGNORED_MANUAL_SQL),
    "leftover_links": (direct_partner.leftover_links, direct_partner.LEFTOVER_LINKS_SQL),
    "tag_instance": (reports.tag_instance, reports.TAG_INSTANCE_SQL),
    "classify_decisions": (reports.classify_decisions, reports.CLASSIFY_DECISIONS_SQL),
    "manual_decisions": (reports.manual_decisions, reports.MANUAL_DECISIONS_SQL),
    "nolinks_to_review": (reports.nolinks_to_review, reports.NOLINKS_TO_REVIEW_SQL),
    "clean_review_ids": (review.clean_review_ids, review.CLEAN_REVIEW_IDS_SQL),
    "split_review_set": (review.split_review_set, review.SPLIT_REVIEW_SET_SQL),
    "validation_scope": (reports.validation_scope, reports.VALIDATION_SCOPE_SQL),
    "embedded_source_ids": (partners.embedded_source_ids, partners.EMBEDDED_SOURCE_IDS_SQL),
    "adapt_partner_layout": (partners.adapt_partner_layout, partners.ADAPT_PARTNER_LAYOUT_SQL),
    "comparison_rates": (direct_partner.comparison_rates, direct_partner.COMPARISON_RATES_SQL),
    "decision_counts": (reports.decision_counts, reports.DECISION_COUNTS_SQL),
    "lookup_share": (validation.lookup_share, validation.LOOKUP_SHARE_SQL),
    "registry_fetch_list": (validation.registry_fetch_list, validation.REGISTRY_FETCH_LIST_SQL),
    "benchmark_matrix": (direct_partner.benchmark_matrix, direct_partner.BENCHMARK_MATRIX_SQL),
    "benchmark_reconciliation": (direct_partner.benchmark_reconciliation,
                                 direct_partner.BENCHMARK_RECONCILIATION_SQL),
    "agreement_by_instance": (direct_partner.agreement_by_instance, direct_partner.AGREEMENT_BY_INSTANCE_SQL),
    "reviewer_agreement": (review.reviewer_agreement, review.REVIEWER_AGREEMENT_SQL),
    "partner_keys": (partners.partner_keys, partners.PARTNER_KEYS_SQL),
    "priority_union": (partners.priority_union, partners.PRIORITY_UNION_SQL),
    "consensus_links": (review.consensus_links, review.CONSENSUS_LINKS_SQL),
    "review_against_auto": (review.review_against_auto, review.REVIEW_AGAINST_AUTO_SQL),
    "review_against_consensus": (review.review_against_consensus, review.REVIEW_AGAINST_CONSENSUS_SQL),
    "divergence_list": (direct_partner.divergence_list, direct_partner.DIVERGENCE_LIST_SQL),
    "missed_list": (direct_partner.missed_list, direct_partner.MISSED_LIST_SQL),
    "dedup_partner_ids": (partners.dedup_partner_ids, partners.DEDUP_PARTNER_IDS_SQL),
    "dedup_link_pairs": (partners.dedup_link_pairs, partners.DEDUP_LINK_PAIRS_SQL),
    "check_headings_present": (validation.check_headings_present, validation.CHECK_HEADINGS_PRESENT_SQL),
    "benchmark_crosswalk_partner": (crosswalk_partner.benchmark_crosswalk_partner,
                                    crosswalk_partner.BENCHMARK_CROSSWALK_PARTNER_SQL),
    "benchmark_direct_partner": (direct_partner.benchmark_direct_partner,
                                 direct_partner.BENCHMARK_DIRECT_PARTNER_SQL),
    "benchmark_experimental_partner": (crosswalk_partner.benchmark_experimental_partner,
                                       crosswalk_partner.BENCHMARK_EXPERIMENTAL_PARTNER_SQL),
    "export_manual_links": (export.export_manual_links, export.EXPORT_MANUAL_LINKS_SQL),
    "progress_report": (reports.progress_report, reports.PROGRESS_REPORT_SQL),
    "ingest_partner_links": (partners.ingest_partner_links, partners.INGEST_PARTNER_LINKS_SQL),
    "decision_changes": (followup.decision_changes, followup.DECISION_CHANGES_SQL),
    "reviewer_workload": (followup.reviewer_workload, followup.REVIEWER_WORKLOAD_SQL),
    "crosswalk_conflicts": (followup.crosswalk_conflicts, followup.CROSSWALK_CONFLICTS_SQL),
    "matcher_regressions": (migration.matcher_regressions, migration.MATCHER_REGRESSIONS_SQL),
    "migration_status": (migration.migration_status, migration.MIGRATION_STATUS_SQL),
    "migration_losses": (migration.migration_losses, migration.MIGRATION_LOSSES_SQL),
    "export_corrections": (migration.export_corrections, migration.EXPORT_CORRECTIONS_SQL),
    "partner_export_delta": (migration.partner_export_delta, migration.PARTNER_EXPORT_DELTA_SQL),
    "benchmark_merged_partner": (review.benchmark_merged_partner, review.BENCHMARK_MERGED_PARTNER_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = data_dir() / scale
    assert_same_rows(fn(spark, str(folder)), duck(folder), sql)
