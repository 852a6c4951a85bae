"""Attack campaigns: the same groups as linking every two failures, and as SQL over stored tables."""

import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, tables_dir
from userpulse.plans import logins


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_campaigns_equal_sql(spark, scale):
    folder = tables_dir(scale)
    found = logins.login_attack_campaigns(spark, folder)
    assert assert_same_rows(found, logins.LOGIN_ATTACK_CAMPAIGNS_SQL, folder) > 0


def _campaigns(rows):
    """Groups of failures (id, user, network, host, second) by comparing every two of them."""
    left, found = list(rows), []
    while left:
        group, reached = [], [left.pop()]
        while reached:
            one = reached.pop()
            group.append(one)
            near = [r for r in left if abs(r[4] - one[4]) <= 60 and (r[1] == one[1] or None is not r[2] == one[2])]
            reached += near
            left = [r for r in left if r not in near]
        if len(group) > 1:
            hosts = {(r[2], r[3]) for r in group if r[2] is not None}
            found.append((min(group)[0], min(r[4] for r in group), max(r[4] for r in group), len(group),
                          len({r[1] for r in group}), len({n for n, _ in hosts}), len(hosts)))
    return sorted(found)


@pytest.mark.parametrize("target_rows", [20, 1_000_000])
def test_campaigns_equal_comparing_every_two_failures(spark, target_rows):
    # Invented failures; a third of them hit one account, and a fifth have no IPv4 address.
    rng = random.Random(5)
    rows = []
    for i in range(300):
        network = None if rng.random() < 0.2 else rng.randrange(40)
        rows.append((i * 7 % 300, 0 if i % 3 == 0 else rng.randrange(1, 60), network, rng.randrange(3), rng.randrange(9000)))
    rows += [(900, 70, None, 0, -9_000_000_000_000), (901, 70, None, 0, 9_000_000_000_000)]
    events = [(i, user, "::1" if net is None else f"10.0.{net}.{host}", "fail", at) for i, user, net, host, at in rows]
    events += [(1000 + at, 0, "10.0.0.1", "success", at) for at in range(0, 9000, 30)]
    df = spark.createDataFrame(events, "login_id long, user_id long, ip string, event_type string, s long")
    found = logins.attack_campaigns(df.withColumn("event_time", F.timestamp_seconds("s")).drop("s"), target_rows=target_rows)
    found = found.withColumns({c: F.unix_seconds(c) for c in ("first_time", "last_time")})
    assert sorted(map(tuple, found.collect())) == _campaigns(rows)


def test_no_failures_give_no_campaigns(spark):
    none = spark.createDataFrame([], "login_id long, user_id long, ip string, event_type string, event_time timestamp")
    assert logins.attack_campaigns(none).count() == 0
