"""Daily runs of the hot-items leaderboard: what they publish, correct and leave alone."""

from datetime import date

import pytest

from oracle import assert_same_rows, tables_dir
from userpulse.plans import catchup, leaderboards
from userpulse.session import work_dir

NOON = 1_511_697_600
FIRST, SECOND = date(2023, 3, 6), date(2023, 3, 7)


def test_runs_equal_sql_and_end_in_the_whole_leaderboard(spark):
    folder, state = tables_dir("sf0.001"), f"{work_dir(spark)}/catch-up-all"
    found = catchup.hot_items_catch_up(spark, folder, state)
    assert assert_same_rows(found, catchup.HOT_ITEMS_CATCH_UP_SQL, folder) > 0
    assert_same_rows(catchup.leaderboard(spark, state), leaderboards.HOT_ITEMS_SQL, folder)
