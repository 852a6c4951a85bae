"""Visits, funnel, retention, payment delays and network bursts: small worked cases, and the same
results in SQL over the stored tables."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, tables_dir
from userpulse.plans import customers, leaderboards, logins, orders, recommendations

NOON = 1_511_697_600


@pytest.mark.parametrize("job, sql", [
    (customers.user_sessions, customers.USER_SESSIONS_SQL),
    (customers.purchase_funnel, customers.PURCHASE_FUNNEL_SQL),
    (customers.user_retention, customers.USER_RETENTION_SQL),
    (orders.order_payment_latency, orders.ORDER_PAYMENT_LATENCY_SQL),
    (logins.login_bursts_by_subnet, logins.LOGIN_BURSTS_BY_SUBNET_SQL),
    (leaderboards.hot_urls_as_arrived, leaderboards.HOT_URLS_AS_ARRIVED_SQL),
    (leaderboards.hot_urls_late_losses, leaderboards.HOT_URLS_LATE_LOSSES_SQL),
    (customers.unique_visitors, customers.UNIQUE_VISITORS_SQL),
    (recommendations.items_bought_together, recommendations.ITEMS_BOUGHT_TOGETHER_SQL),
    (recommendations.recommended_items, recommendations.RECOMMENDED_ITEMS_SQL),
])
def test_jobs_equal_sql(spark, job, sql):
    folder = tables_dir("sf0.01")
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


def test_bursts_from_one_network_ignore_how_addresses_are_written(spark):
    ips = ["10.0.0.1", "010.0.0.01", "10.0.0.9", "10.0.0.256", "10.0.0.1:80", "10.0.0.1\n", "::1", None, "10.0.1.1"]
    rows = [(i, i % 2, ip, "fail", NOON) for i, ip in enumerate(ips)]
    events = spark.createDataFrame(rows, "login_id long, user_id long, ip string, event_type string, s long")
    found = logins.subnet_bursts(events.withColumn("event_time", F.timestamp_seconds("s"))).collect()
    assert [(r.network, r["first"].login_id, r.failures, r.addresses, r.users) for r in found] == [
        ("10.0.0.0/24", 0, 3, 2, 2)]


@pytest.mark.parametrize("block_items", [3, 1000])
def test_pairs_equal_plain_counting_with_one_user_buying_a_third(spark, block_items):
    rng = random.Random(1)
    baskets = {user: rng.sample(range(60), rng.randrange(12)) for user in range(40)}
    baskets[7] = range(2, 110)  # about a third of all purchases
    baskets[8] = range(40, 75)
    bought = [(user, item) for user, basket in baskets.items() for item in basket]
    counts = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    found = recommendations.bought_together(spark.createDataFrame(bought, "user_id long, item_id long"), block_items)
    assert {(a, b): n for a, b, n in found.collect()} == {pair: n for pair, n in counts.items() if n > 1}
    none = spark.createDataFrame([], "user_id long, item_id long")
    assert recommendations.bought_together(none).count() == 0
