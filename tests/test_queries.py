"""Compare the built-in queries with their DuckDB reference SQL on sample tables with dirty rows added."""

import bisect
from concurrent.futures import ThreadPoolExecutor

import pytest

from audiloom.cli import get_builtin_queries
from audiloom.queries import (
    audience_reports,
    audiences,
    dictionary,
    estimates,
    jobs,
    learning,
    profiles,
    purchases,
    quality,
    reach,
    rule_reports,
    streams,
)
from tests import duck
from tests.builders import write_dirty_sample

SQL_BY_QUERY = {
    jobs.dictionary_job: jobs.PUBLISHED_DICTIONARY_SQL,
    jobs.audiences_job: jobs.PUBLISHED_MEMBERS_SQL,
    jobs.profiles_job: jobs.PUBLISHED_PROFILES_SQL,
    jobs.daily_run: jobs.PUBLISHED_COUNTS_SQL,
    jobs.backfill_week: jobs.WEEK_OF_PROFILES_SQL,
    jobs.keyword_audience_job: jobs.KEYWORD_AUDIENCE_SQL,
    jobs.query_audience_job: jobs.BIG_SPENDER_AUDIENCE_SQL,
    jobs.audience_lists_job: jobs.AUDIENCE_LISTS_SQL,
    jobs.audience_delta_export: jobs.AUDIENCE_CHANGES_SQL,
    jobs.input_retention_job: jobs.RETAINED_INPUT_DAYS_SQL,
    dictionary.target_entries: dictionary.TARGET_ENTRIES_SQL,
    dictionary.segment_name_parts: dictionary.SEGMENT_NAME_PARTS_SQL,
    dictionary.segment_families: dictionary.SEGMENT_FAMILIES_SQL,
    dictionary.category_entries: dictionary.CATEGORY_ENTRIES_SQL,
    dictionary.category_nodes: dictionary.CATEGORY_NODES_SQL,
    dictionary.category_label_overrides: dictionary.CATEGORY_LABEL_OVERRIDES_SQL,
    dictionary.geo_entries: dictionary.GEO_ENTRIES_SQL,
    dictionary.brand_file_entries: dictionary.BRAND_FILE_ENTRIES_SQL,
    dictionary.dictionary_conflicts: dictionary.DICTIONARY_CONFLICTS_SQL,
    dictionary.segment_keyword_search: dictionary.SEGMENT_KEYWORD_SEARCH_SQL,
    profiles.base_profiles: profiles.BASE_PROFILES_SQL,
    profiles.device_signals: profiles.DEVICE_SIGNALS_SQL,
    profiles.merged_signals: profiles.MERGED_SIGNALS_SQL,
    profiles.profiles_under_edition: profiles.PROFILES_UNDER_EDITION_SQL,
    profiles.source_segment_counts: profiles.SOURCE_SEGMENT_COUNTS_SQL,
    profiles.source_coverage: profiles.SOURCE_COVERAGE_SQL,
    profiles.activity_lookback_segments: profiles.ACTIVITY_LOOKBACK_SEGMENTS_SQL,
    profiles.profile_changes: profiles.PROFILE_CHANGES_SQL,
    profiles.segment_history: profiles.SEGMENT_HISTORY_SQL,
    profiles.current_profiles_upsert: profiles.CURRENT_PROFILES_UPSERT_SQL,
    audiences.audience_match_any: audiences.AUDIENCE_MATCH_ANY_SQL,
    audiences.audience_match_all: audiences.AUDIENCE_MATCH_ALL_SQL,
    audiences.campaign_target_list: audiences.CAMPAIGN_TARGET_LIST_SQL,
    audiences.code_rule_members: audiences.CODE_RULE_MEMBERS_SQL,
    audiences.query_rule_members: audiences.QUERY_RULE_MEMBERS_SQL,
    audience_reports.audience_sizes: audience_reports.AUDIENCE_SIZES_SQL,
    audience_reports.audience_churn: audience_reports.AUDIENCE_CHURN_SQL,
    audience_reports.audience_preview: audience_reports.AUDIENCE_PREVIEW_SQL,
    audience_reports.audience_overlap: audience_reports.AUDIENCE_OVERLAP_SQL,
    audience_reports.audience_segment_affinity: audience_reports.AUDIENCE_SEGMENT_AFFINITY_SQL,
    audience_reports.audience_purchase_performance: audience_reports.AUDIENCE_PURCHASE_PERFORMANCE_SQL,
    rule_reports.code_rule_check: rule_reports.CODE_RULE_CHECK_SQL,
    rule_reports.rule_code_contribution: rule_reports.RULE_CODE_CONTRIBUTION_SQL,
    rule_reports.rule_keyword_refresh: rule_reports.RULE_KEYWORD_REFRESH_SQL,
    purchases.price_band_buyers: purchases.PRICE_BAND_BUYERS_SQL,
    purchases.high_value_purchases: purchases.HIGH_VALUE_PURCHASES_SQL,
    purchases.repeat_buyers: purchases.REPEAT_BUYERS_SQL,
    purchases.repeat_buyers_week: purchases.REPEAT_BUYERS_WEEK_SQL,
    purchases.repeat_buyers_rolling: purchases.REPEAT_BUYERS_ROLLING_SQL,
    purchases.buyer_rfm_scores: purchases.BUYER_RFM_SCORES_SQL,
    purchases.cart_abandoners: purchases.CART_ABANDONERS_SQL,
    quality.device_id_types: quality.DEVICE_ID_TYPES_SQL,
    quality.device_id_quarantine: quality.DEVICE_ID_QUARANTINE_SQL,
    quality.platform_id_agreement: quality.PLATFORM_ID_AGREEMENT_SQL,
    quality.snapshot_readiness: quality.SNAPSHOT_READINESS_SQL,
    quality.unmapped_codes: quality.UNMAPPED_CODES_SQL,
    quality.null_list_losses: quality.NULL_LIST_LOSSES_SQL,
    quality.brand_key_collisions: quality.BRAND_KEY_COLLISIONS_SQL,
    reach.segment_reach: reach.SEGMENT_REACH_SQL,
    reach.category_reach_rollup: reach.CATEGORY_REACH_ROLLUP_SQL,
    reach.region_reach_rollup: reach.REGION_REACH_ROLLUP_SQL,
    reach.greedy_reach_plan: reach.GREEDY_REACH_PLAN_SQL,
    reach.segment_pair_lift: reach.SEGMENT_PAIR_LIFT_SQL,
    reach.segment_bundles: reach.SEGMENT_BUNDLES_SQL,
    reach.frequent_segment_sets: reach.FREQUENT_SEGMENT_SETS_SQL,
    estimates.approx_heavy_device_ids: estimates.HEAVY_DEVICE_IDS_SQL,
    estimates.approx_similar_devices: estimates.SIMILAR_DEVICES_SQL,
    streams.stream_price_band_members: streams.PRICE_BAND_MEMBERS_SQL,
    streams.stream_repeat_buyers: streams.DAILY_REPEAT_BUYERS_SQL,
    streams.stream_purchase_bursts: streams.PURCHASE_BURSTS_SQL,
    streams.stream_audience_conversions: streams.AUDIENCE_CONVERSIONS_SQL,
    streams.stream_activity_profiles: streams.ACTIVITY_PROFILES_SQL,
    streams.stream_rule_members: streams.DAILY_RULE_MEMBERS_SQL,
    streams.stream_latest_locations: streams.LATEST_LOCATIONS_SQL,
}

# Queries with no exact SQL equivalent. Their operators are tested against brute force and held-out data.
EXPECTED_SCHEMAS = {
    audiences.nested_audience_members: "scode:string,custom_segment:string,first_round:int",
    learning.purchase_propensity: "scode:string,bought:boolean,held_out:boolean,score:double",
    learning.lookalike_audience: "scode:string,position:bigint,score:double,withheld:boolean",
    learning.lookalike_propagation: "scode:string,is_seed:boolean,score:double",
    learning.gender_segment_fill: (
        "scode:string,known_segment:string,held_out:boolean,probability:double,predicted_segment:string"
    ),
    learning.device_clusters: "scode:string,code_count:bigint,cluster_id:int,distance:double",
    learning.category_recommendations: "scode:string,position:int,category_key:bigint,score:double",
    learning.related_segment_suggestions: (
        "custom_segment:string,position:int,segment:string,label:string,table_name:string,"
        "shared:bigint,lift:double,score:double"
    ),
}


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    sample_dir = tmp_path_factory.mktemp("rough")
    write_dirty_sample(data_root / "sf0.01", sample_dir)
    return str(sample_dir)


@pytest.fixture(scope="module")
def connection(data_dir):
    return duck.connect(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle on tables this small."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(
            lambda query_fn: duck.collect_result(query_fn(spark, data_dir)), query
        )
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_reference_sql(query, results, connection):
    duck.assert_matches_sql(results[query].result(), connection, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=name_of)
def test_query_without_reference_sql_returns_rows_with_expected_schema(query, results):
    result = results[query].result()
    assert ",".join(map(":".join, result.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result.rows


def test_dry_run_reports_problems_for_exactly_the_rejected_rules(
    spark, data_dir, connection
):
    report = rule_reports.query_rule_check(spark, data_dir)
    duck.assert_matches_sql(
        duck.collect_result(report.drop("problem")),
        connection,
        rule_reports.QUERY_RULE_CHECK_SQL,
    )
    assert all(row.accepted != bool(row.problem) for row in report.collect())


@pytest.mark.parametrize(
    "estimate, statement, tolerance",
    [
        (
            estimates.approx_weekly_segment_reach,
            estimates.EXACT_WEEKLY_SEGMENT_REACH_SQL,
            {"rel": 0.05, "abs": 2},
        ),
        (
            estimates.approx_rule_reach,
            estimates.EXACT_RULE_REACH_SQL,
            {"rel": 0.05, "abs": 2},
        ),
        (
            estimates.approx_audience_overlap,
            estimates.EXACT_AUDIENCE_SIMILARITY_SQL,
            {"abs": 0.03},
        ),
    ],
    ids=["segment reach", "rule reach", "audience overlap"],
)
def test_estimate_is_within_tolerance_of_exact_value(
    spark, data_dir, connection, estimate, statement, tolerance
):
    exact = {row[:-1]: row[-1] for row in connection.sql(statement).fetchall()}
    assert {
        row[:-1]: row[-1] for row in estimate(spark, data_dir).collect()
    } == pytest.approx(exact, **tolerance)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, data_dir, connection
):
    prices_by_day = dict(connection.sql(estimates.EXACT_DAILY_PRICES_SQL).fetchall())
    rows = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert {row.day: row.purchases for row in rows} == {
        day: len(prices) for day, prices in prices_by_day.items()
    }
    for row in rows:
        prices, tolerance = prices_by_day[row.day], 0.001 * row.purchases + 1
        for quantile, price in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect.bisect_left(prices, price) + 1
            max_rank = bisect.bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.purchases
                <= max_rank + tolerance
            )


def test_all_builtin_queries_are_tested():
    tested_separately = {
        rule_reports.query_rule_check,
        estimates.approx_weekly_segment_reach,
        estimates.approx_rule_reach,
        estimates.approx_audience_overlap,
        estimates.approx_price_quantiles,
    }
    assert set(get_builtin_queries().values()) == {
        *SQL_BY_QUERY,
        *EXPECTED_SCHEMAS,
        *tested_separately,
    }
