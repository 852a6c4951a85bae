"""Leaderboards: hand-checked small inputs, the report text, and SQL on the tables."""
from datetime import datetime, timezone

import pytest

from oracle import assert_same_rows, tables_dir
from userpulse.operators import windows
from userpulse.plans import behavior, leaderboards

# Behaviour lines: a filtered 'buy', a tie at the cut and an event on a window boundary.
BEHAVIOR_LINES = [
    "1,10,100,pv,1511658000",
    "2,10,100,pv,1511658060",
    "3,20,100,pv,1511658120",
    "4,30,200,pv,1511658180",
    "5,40,200,pv,1511658240",
    "6,40,200,buy,1511658299",
    "7,40,200,pv,1511658300",
    "8,40,200,pv,1511658301",
]

# Access-log lines: the third is 8 s out of order; the fourth is not a GET.
LOG_LINES = [
    "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a",
    "10.0.0.2 - - 17/05/2015:10:05:12 +0000 GET /b",
    "10.0.0.3 - - 17/05/2015:10:05:04 +0000 GET /a",
    "10.0.0.4 - - 17/05/2015:10:05:13 +0000 POST /a",
]


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc).replace(tzinfo=None)


LEADERBOARD_QUERIES = [
    "hot_items", "hot_items_daily", "hot_items_hourly", "hot_buy_items", "hot_categories", "item_window_counts",
    "hot_urls", "hot_ips", "url_window_counts", "hot_items_report", "hot_urls_report", "hot_urls_report_legacy",
    "hot_urls_late_dropped", "hot_items_as_arrived", "hot_users_hourly",
]


@pytest.mark.parametrize("name", LEADERBOARD_QUERIES)
def test_leaderboards_match_sql(spark, name):
    folder = tables_dir("sf0.01")
    sql = getattr(leaderboards, name.upper() + "_SQL")
    assert assert_same_rows(getattr(leaderboards, name)(spark, folder), sql, folder) > 0


@pytest.mark.parametrize("name", ["behavior_hourly_counts", "user_daily_behavior"])
def test_behavior_aggregates_match_sql(spark, name):
    folder = tables_dir("odd")
    sql = getattr(behavior, name.upper() + "_SQL")
    assert assert_same_rows(getattr(behavior, name)(spark, folder), sql, folder) > 0


def test_keys_far_from_the_first_ranks_are_left_out_before_ranking(spark):
    rows = [("a", f"/{i}", n) for i, n in enumerate([9, 7, 5, 5, 4, 1, 1])] + [("b", f"/{i}", 1) for i in range(5)]
    rows += [("c", "/0", 8), ("c", "/1", 1), (None, "/0", 3)]
    counts = spark.createDataFrame(rows, "site string, url string, view_count long")
    found = windows.contenders(counts, ["site"], "view_count", 3)
    assert found.columns == counts.columns
    # Ties stay, and so do groups in which a count of one may be enough.
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, rows[:4] + rows[7:]))
