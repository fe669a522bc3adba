"""Every job with reference SQL returns the same rows as DuckDB on the sf0.01 tables."""

import pytest

from dimflow.plans import dimensions, facts, histories, loads, merges, reports, skew

from tests.compare import assert_same, duck

CASES = [
    (merges.scd1_apply, merges.TYPE1_UPSERT_SQL, False),
    (merges.collapse_updates, merges.LAST_CHANGE_VALUES_SQL, False),
    (merges.overlay_updates, merges.UPDATE_ONLY_OVERLAY_SQL, False),
    (merges.new_records, merges.INSERTED_CHANGE_ROWS_SQL, False),
    (merges.untouched_records, merges.UNCHANGED_DIMENSION_ROWS_SQL, False),
    (merges.changed_records, merges.SEGMENT_CHANGES_SQL, False),
    (merges.upsert_stats, merges.UPSERT_COUNTS_SQL, False),
    (merges.distinct_keys, merges.CHANGE_KEYS_SQL, False),
    (merges.first_by_key, merges.FIRST_CUSTOMERS_SQL, True),
    (merges.scd2_apply, merges.TYPE2_MERGE_SQL, False),
    (merges.scd2_stats, merges.TYPE2_MERGE_COUNTS_SQL, False),
    (merges.scd2_expire, merges.EXPIRED_CURRENT_VERSIONS_SQL, False),
    (merges.scd2_fill_end_date, merges.FILLED_END_DATES_SQL, False),
    (merges.scd2_chain, merges.CHAINED_HISTORY_SQL, False),
    (merges.scd2_current, merges.CURRENT_VERSIONS_SQL, False),
    (merges.scd2_as_of, merges.VERSIONS_VALID_ON_DATE_SQL, False),
    (merges.scd2_history, merges.HISTORY_NEWEST_FIRST_SQL, True),
    (skew.key_lookup, skew.PURCHASES_OF_ONE_CUSTOMER_SQL, False),
    (skew.key_distribution, skew.PURCHASES_PER_CUSTOMER_SQL, False),
    (skew.skew_join, skew.PURCHASES_JOINED_TO_CUSTOMERS_SQL, False),
    (skew.skew_join_left, skew.PURCHASES_LEFT_JOINED_TO_CUSTOMERS_SQL, False),
    (skew.hot_keys, skew.CUSTOMERS_WITH_ONE_PERCENT_SQL, False),
    (skew.salt_bucket_plan, skew.SALT_BUCKETS_PER_HOT_CUSTOMER_SQL, False),
    (skew.customer_spend, skew.SPEND_PER_CUSTOMER_AND_CURRENCY_SQL, False),
    (reports.revenue_by_segment_current, reports.REVENUE_BY_CURRENT_SEGMENT_SQL, False),
    (reports.revenue_by_region, reports.REVENUE_BY_REGION_SQL, False),
    (reports.customer_version_counts, reports.VERSIONS_PER_CUSTOMER_SQL, False),
    (reports.late_changes_report, reports.LATE_CHANGES_PER_BATCH_SQL, False),
    (reports.history_growth_by_month, reports.HISTORY_GROWTH_SQL, False),
    (reports.backdated_changes, reports.BACKDATED_CHANGE_ROWS_SQL, False),
    (reports.orphan_purchases, reports.ORPHAN_BUYERS_SQL, False),
    (reports.duplicate_changes, reports.REPLAYED_SEQUENCES_SQL, False),
    (reports.customer_overview, reports.CUSTOMER_OVERVIEW_SQL, False),
    (reports.snapshot_diff, reports.SNAPSHOT_CHANGES_SQL, False),
    (reports.scd2_integrity_report, reports.DAMAGED_HISTORY_SQL, False),
    (reports.scd2_compact, reports.COMPACTED_HISTORY_SQL, False),
    (reports.monthly_segment_snapshot, reports.SEGMENT_AT_MONTH_ENDS_SQL, False),
    (reports.purchases_segment_as_of, reports.SEGMENT_ON_PURCHASE_DATE_SQL, False),
    (reports.attribute_change_counts, reports.ATTRIBUTE_CHANGES_PER_BATCH_SQL, False),
    (loads.changes_ingest, loads.CLEAN_CHANGES_SQL, False),
    (loads.purchases_ingest, loads.DISTINCT_PURCHASES_SQL, False),
    (loads.scd2_read_range, loads.HISTORY_OF_2022_SQL, False),
    (loads.scd1_load_batch, loads.TYPE1_FIRST_BATCH_SQL, False),
    (loads.scd1_load_all_batches, loads.TYPE1_ALL_BATCHES_SQL, False),
    (loads.scd2_load_batch, loads.TYPE2_FIRST_BATCH_SQL, False),
    (loads.scd2_load_batch_chained, loads.TYPE2_CHAINED_FIRST_BATCH_SQL, False),
    (reports.customer_audit_trail, reports.ATTRIBUTE_CHANGES_IN_HISTORY_SQL, False),
    (dimensions.mixed_type_load, dimensions.MIXED_HISTORY_TYPES_SQL, False),
    (dimensions.snapshot_history_load, dimensions.HISTORY_LIKE_SNAPSHOT_SQL, False),
    (facts.closed_month_restatement, facts.RESTATED_MONTHS_SQL, False),
    (facts.segment_move_effect, facts.PURCHASES_AROUND_MOVES_SQL, False),
    (loads.history_batch_withdrawal, loads.TYPE2_CHAINED_WITHOUT_SIXTH_BATCH_SQL, False),
    (loads.dimension_change_feed, loads.CHANGES_PER_BATCH_SQL, False),
    (loads.snapshot_changes_by_range, loads.CHANGED_BY_FIRST_BATCH_SQL, False),
    (histories.segment_stay_survival, histories.SEGMENT_SURVIVAL_SQL, False),
    (facts.purchase_sessions, facts.PURCHASE_SESSIONS_SQL, False),
    (histories.two_timeline_history, histories.TWO_TIMELINES_SQL, False),
    (histories.history_disagreements, histories.DISAGREEING_PERIODS_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    import os
    sf_dir = os.path.join(data_root, request.param) if request.param != "odd" else \
        os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{sf_dir} is missing")
    return sf_dir, duck(sf_dir)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql, ordered):
    sf_dir, con = tables
    assert_same(job(spark, sf_dir), con, sql, ordered)
