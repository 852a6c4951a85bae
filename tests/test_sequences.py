"""Sequence operators and the login and order jobs against plain-Python statements of the rules.

Random inputs use dense timestamps so that ties and exact-horizon gaps occur, and the scans run
with a tiny row target so that every key is split and matches must be carried across chunks.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, tables_dir
from userpulse.operators import sequences
from userpulse.plans import  logins, orders

T = 2_000_000
BASE = 1_558_430_800


def _brute_flush(rows):
    """rows: (key, id, us). Flush time per id: T + earliest same-key time in [us - T, us]."""
    by_key = defaultdict(list)
    for key, i, us in rows:
        by_key[key].append(us)
    return {i: T + min(u for u in by_key[key] if us - T <= u <= us) for key, i, us in rows}


def _random_events(seed, n=300, keys=6, span_s=40):
    rng = random.Random(seed)
    return [(rng.randrange(keys), i, (BASE + rng.randrange(span_s)) * 1_000_000 + rng.choice([0, 0, 500_000]))
            for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_flush_times_match_brute_force(spark, seed):
    rows = _random_events(seed)
    df = spark.createDataFrame(rows, "k long, id long, us long").withColumn("t", F.timestamp_micros("us"))
    got = {r.id: r.flush_us for r in sequences.flush_times(df, ["k"], "t", "id", T, target_rows=7).collect()}
    assert got == _brute_flush(rows)


@pytest.mark.parametrize("seed", [4, 5])
def test_next_and_previous_match_at_any_distance(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(4), i, rng.randrange(200) * 1_000_000, rng.random() < 0.3) for i in range(250)]
    df = spark.createDataFrame(rows, "k long, id long, us long, hit boolean")
    nxt = sequences.next_match(df, ["k"], "us", ["us", "id"], F.col("hit"), [], "n", target_rows=9)
    prv = sequences.previous_match(df, ["k"], "us", ["us", "id"], F.col("hit"), [], "p", target_rows=9)
    got_next = {r.id: (r.n.id if r.n else None) for r in nxt.collect()}
    got_prev = {r.id: (r.p.id if r.p else None) for r in prv.collect()}
    order = sorted(rows, key=lambda r: (r[0], r[2], r[1]))
    for k, i, us, _ in rows:
        same = [r for r in order if r[0] == k]
        later = [r[1] for r in same if (r[2], r[1]) > (us, i) and r[3]]
        earlier = [r[1] for r in same if (r[2], r[1]) < (us, i) and r[3]]
        assert got_next[i] == (later[0] if later else None)
        assert got_prev[i] == (earlier[-1] if earlier else None)


def _random_logins(seed, n=400):
    rng = random.Random(seed)
    types = ["fail"] * 6 + ["success", "FAIL", " fail", None]
    rows = []
    for i in range(n):
        rows.append((i, rng.randrange(5), rng.choice(["1.1.1.1", "2.2.2.2", None]), rng.choice(types),
                     BASE + rng.randrange(60)))
    rows += rows[:10]  # deliveries repeated identically
    rows.append((n, None, "3.3.3.3", "fail", BASE))  # no user
    rows.append((n + 1, 1, "3.3.3.3", "fail", None))  # no time
    return rows


def _clean(rows):
    seen = {}
    for r in rows:
        if r[1] is not None and r[4] is not None:
            seen[r[0]] = r
    return sorted(seen.values(), key=lambda r: (r[4], r[0]))


def _brute_bursts(rows, key_index=1):
    fails = [r for r in _clean(rows) if r[3] == "fail" and r[key_index] is not None]
    flush = {}
    for r in fails:
        earliest = min(x[4] for x in fails if x[key_index] == r[key_index] and r[4] - 2 <= x[4] <= r[4])
        flush[r[0]] = (r[key_index], earliest + 2)
    groups = defaultdict(list)
    for r in fails:
        groups[flush[r[0]]].append(r)
    return sorted(g[0][0] for g in groups.values() if len(g) >= 2)


def _brute_pairs(rows, key_index=1):
    events = [r for r in _clean(rows) if r[key_index] is not None]
    pairs = []
    by_key = defaultdict(list)
    for r in events:
        by_key[r[key_index]].append(r)
    for seq in by_key.values():
        for a, b in zip(seq, seq[1:]):
            if a[3] == "fail" and b[3] == "fail" and b[4] - a[4] < 2:
                pairs.append((a[0], b[0]))
    return sorted(pairs)


def _simulate_timers(rows, within=2_000_000, lag=1_000):
    """Event-by-event run of the per-user buffer with flush timers under an ascending watermark,
    reading events in login_id order."""
    buffers, timers, alerts = defaultdict(list), defaultdict(list), []
    top = None

    def fire(limit):
        for user in list(timers):
            due = [t for t in timers[user] if limit is None or t <= limit]
            if due:
                timers[user] = [t for t in timers[user] if not (limit is None or t <= limit)]
                if len(buffers[user]) >= 2:
                    alerts.append(buffers[user][0])
                buffers[user] = []

    for login_id, user, _ip, kind, seconds in sorted(_clean(rows), key=lambda r: r[0]):
        us = seconds * 1_000_000
        if kind == "fail":
            buffers[user].append(login_id)
            timers[user].append(us + within)
        if top is None or us > top:
            top = us
            fire(top - lag)
    fire(None)
    return sorted(alerts)


def _brute_outcomes(rows, deadline=900):
    events = [r for r in sorted({r[0]: r for r in rows if r[1] is not None and r[3] is not None}.values(),
                                key=lambda r: (r[3], r[0]))]
    out = {}
    for r in events:
        if r[2] != "create":
            continue
        pays = [p for p in events if p[1] == r[1] and p[2] == "pay" and (p[3], p[0]) > (r[3], r[0])]
        ok = bool(pays) and pays[0][3] - r[3] < deadline
        out[r[0]] = ("success", pays[0][0]) if ok else ("timeout", None)
    return out


LOGIN_QUERIES = ["login_fail_bursts", "login_fail_burst_groups", "login_fail_bursts_by_ip", "consecutive_login_failures",
                 "consecutive_failures_by_ip", "login_alerts_daily", "login_failure_rate_hourly",
                 "login_takeover_suspects"]
ORDER_QUERIES = ["order_payment_outcomes", "orders_paid", "orders_timed_out", "timed_out_then_paid",
                 "order_create_next_pay", "orphan_payments", "repeat_payments", "order_outcomes_hourly",
                 "order_outcomes_as_arrived"]


@pytest.mark.parametrize("name", LOGIN_QUERIES)
def test_login_jobs_match_sql(spark, name):
    folder = tables_dir("sf0.1")  # the smaller tables hold no failure bursts
    assert assert_same_rows(getattr(logins, name)(spark, folder), getattr(logins, name.upper() + "_SQL"), folder) > 0


@pytest.mark.parametrize("name", ORDER_QUERIES)
def test_order_jobs_match_sql(spark, name):
    folder = tables_dir("sf0.01")
    assert assert_same_rows(getattr(orders, name)(spark, folder), getattr(orders, name.upper() + "_SQL"), folder) > 0


def test_order_outcomes_written_replaces_earlier_runs(spark, tmp_path):
    folder = tables_dir("sf0.01")
    first = {r.outcome: r.rows_written for r in orders.order_outcomes_written(spark, folder, str(tmp_path)).collect()}
    second = {r.outcome: r.rows_written for r in orders.order_outcomes_written(spark, folder, str(tmp_path)).collect()}
    assert first == second
    written = spark.read.parquet(str(tmp_path / "success")).unionByName(spark.read.parquet(str(tmp_path / "timeout")))
    assert_same_rows(written, orders.ORDER_PAYMENT_OUTCOMES_SQL, folder)


def test_a_far_outlier_leaves_the_ranges_of_a_heavy_key_even(spark):
    times = [10 * i for i in range(4000)] + [9_000_000_000_000_000_000, -9_000_000_000_000_000_000]
    rows = spark.createDataFrame([(1, t) for t in times] + [(2, 5)], "k long, t long")
    chunked = sequences._chunked(rows, ["k"], "t", 500)
    sizes = {(r["k"], r["_chunk"]): r["count"] for r in chunked.groupBy("k", "_chunk").count().collect()}
    assert sizes.pop((2, 0)) == 1 and sum(sizes.values()) == len(times)
    assert len(sizes) >= 8 and max(sizes.values()) < 700
    ordered = [r["_chunk"] for r in chunked.where("k = 1").orderBy("t").collect()]
    assert ordered == sorted(ordered)
