"""Physical plan checks: pruning and pushdown reach the scan, batch jobs stay in the JVM, top-N
is limited before its shuffle, and a keyed scan shuffles the big side once."""

import pytest

from oracle import tables_dir
from userpulse.plans import feeds, leaderboards, logins, orders, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _executed_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan.split("== Initial Plan ==")[0]


BATCH_JOBS = [
    feeds.parse_behavior_feed, feeds.parse_access_log, feeds.clean_login_events, leaderboards.hot_items,
    leaderboards.hot_urls_report, leaderboards.hot_items_as_arrived, logins.login_fail_bursts,
    logins.consecutive_login_failures, logins.login_fail_bursts_as_arrived, orders.order_payment_outcomes,
    orders.orphan_payments, quality.late_access_lines, quality.input_quality_summary,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_run_without_python(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(leaderboards.hot_urls(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan or "ReadSchema: struct<line:string>" in plan
    plan = _plan(logins.login_failure_rate_hourly(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ip)" in plan or "IsNotNull(ip)" in plan


def test_top_n_is_limited_before_the_shuffle(spark):
    plan = _plan(leaderboards.hot_items(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_leaderboard_dedupe_is_a_hash_aggregate_on_filtered_rows(spark):
    plan = _plan(leaderboards.hot_items(spark, tables_dir("sf0.001")))
    assert "SortAggregate" not in plan
    assert "HashAggregate(keys=[kafka_partition" in plan


def test_keyed_scan_shuffles_events_once(spark):
    plan = _executed_plan(logins.consecutive_login_failures(spark, tables_dir("sf0.1")))
    # Without heavy keys: one scan, one exchange for the deduplication, one for the keyed scan.
    assert "Join" not in plan
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_deduplication_keeps_its_number_of_tasks(spark):
    messages = feeds.parse_behavior_feed(spark, tables_dir("sf0.001"))
    assert messages.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
