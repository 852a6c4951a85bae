"""Continuous sequence detectors on keyed state (``applyInPandasWithState``).

Events of one key may arrive out of order. The *event clock* trails the greatest event time read in
earlier micro-batches by a small delay; an event before it is late. A result is final, and emitted
once, when the clock has passed the last instant at which an event in time could still change it. A
late event counts wherever its result is not final yet, and is dropped elsewhere.

Spark itself drops rows before its watermark. It is therefore set back by the detector's horizon:
the longest time by which a late event can matter. The state of a key holds only what a future event
could still meet. An event-time timeout wakes a key when its next result becomes final, so results
come out even if the key receives no further events.

All times inside the state are epoch microseconds, so no timestamp ever has to fit pandas'
nanosecond range.

Most users and orders have a few events only, and calling Python costs far more than such a key's events.
So keys are dealt to ``GROUPS`` groups, and a call handles all keys of a group that have something to do.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from userpulse.session import ship_package
from userpulse.streaming.common import after_watermark

# How far the event clock trails the greatest event time read.
DELAY_MS = 1
HORIZON_US = 2_000_000
DEADLINE_US = 900_000_000

# Keys share so many groups, each with one state.
GROUPS = 4096

# Before any event has been read, no event is late.
NO_CLOCK = -(2**63)
# Spark's watermark column has to fit pandas' timestamps, which end in 2262. From 2200 on (in
# microseconds) it therefore runs 2**13 times slower, so that it reaches every possible event time.
_SLOW_FROM_US = 7_258_118_400_000_000
_SLOW_BITS = 13

PAIR_SCHEMA = "first_login_id bigint, next_login_id bigint, user_id bigint, ip string, event_type string"
PAIR_STATE = (
    "keys array<bigint>, dues array<bigint>, "
    "ids array<array<bigint>>, times array<array<bigint>>, types array<array<string>>, ips array<array<string>>, "
    "last_id array<bigint>, last_us array<bigint>, last_type array<string>, last_ip array<string>"
)

ALERT_SCHEMA = "login_id bigint, user_id bigint, ip string, event_time_us bigint"
BURST_STATE = (
    "keys array<bigint>, dues array<bigint>, "
    "ids array<array<bigint>>, times array<array<bigint>>, ips array<array<string>>, clock_us array<bigint>"
)

OUTCOME_SCHEMA = (
    "create_event_id bigint, order_id bigint, outcome string, create_us bigint, pay_event_id bigint, pay_us bigint"
)
ORDER_STATE = (
    "keys array<bigint>, dues array<bigint>, "
    "create_ids array<array<bigint>>, create_times array<array<bigint>>, settled array<array<boolean>>, "
    "pay_ids array<array<bigint>>, pay_times array<array<bigint>>"
)


def _set_back_us(horizon_us: int) -> int:
    """How far Spark's watermark trails the event clock; a millisecond more than the horizon, as
    Spark also drops rows that equal its watermark."""
    return horizon_us + 1_000


def _clock_us(state: GroupState, horizon_us: int) -> int:
    """The event clock in microseconds."""
    watermark_ms = int(state.getCurrentWatermarkMs())
    if watermark_ms <= 0:
        return NO_CLOCK
    clock = watermark_ms * 1000 + _set_back_us(horizon_us)
    return clock if clock <= _SLOW_FROM_US else _SLOW_FROM_US + ((clock - _SLOW_FROM_US) << _SLOW_BITS)


def _wake_after(state: GroupState, us: int, horizon_us: int) -> None:
    """Call the key again once the event clock is past ``us``."""
    clock = us if us <= _SLOW_FROM_US else _SLOW_FROM_US + ((us - _SLOW_FROM_US) >> _SLOW_BITS)
    at_ms = (clock - _set_back_us(horizon_us)) // 1000
    state.setTimeoutTimestamp(max(at_ms, int(state.getCurrentWatermarkMs()) + 1))


def _arrived(batches: Iterator[pd.DataFrame]) -> dict[int, list[tuple]]:
    """New events of each key as (us, id, type, ip) in order of time and id, one per id."""
    events: dict[int, dict] = defaultdict(dict)
    for pdf in batches:
        text = pdf[["type", "ip"]].astype(object)
        text = text.where(text.notna(), None)
        columns = pdf["key"].tolist(), pdf["us"].tolist(), pdf["id"].tolist(), text["type"], text["ip"]
        for key, us, i, kind, ip in zip(*columns, strict=True):
            events[key][i] = (us, i, kind, ip)
    return {key: sorted(found.values(), key=lambda e: e[:2]) for key, found in events.items()}


def _each_key(step, columns: list[str], horizon_us: int):
    """A state function for a group of keys from ``step``, which handles one key.

    ``step(key, new, old, clock)`` takes a key's new events, its state (or None) and the event clock. It
    gives the rows to emit, the new state (None to forget the key) and when to call it again. The group's
    state holds the keys, when each is due, and a list of each field of their states.
    """
    def handle(_group, batches, state: GroupState):
        clock = _clock_us(state, horizon_us)
        keys, dues, *fields = state.get if state.exists else ([], [])
        kept = {key: (due, old) for key, due, *old in zip(keys, dues, *fields, strict=True)}
        new = _arrived(batches)
        out = []
        for key in [*new, *(key for key, (due, _) in kept.items() if due < clock and key not in new)]:
            rows, after, due = step(key, new.get(key, []), kept[key][1] if key in kept else None, clock)
            out += rows
            if after is not None:
                kept[key] = (due, after)
            else:
                kept.pop(key, None)
        if kept:
            olds = [list(x) for x in zip(*(old for _, old in kept.values()), strict=True)]
            state.update((list(kept), [due for due, _ in kept.values()], *olds))
            _wake_after(state, min(due for due, _ in kept.values()), horizon_us)
        elif state.exists:
            state.remove()
        if out:
            # Ids and times may be missing, and must not become fractions for that.
            frame = pd.DataFrame(out, columns=columns, dtype=object)
            yield frame.astype({c: "Int64" for c in columns if c.endswith(("_id", "_us"))})

    return handle


def _keyed_events(events: DataFrame, key: str, id_col: str, delay_ms: int, horizon_us: int, keep=None) -> DataFrame:
    """Project events to (group, key, id, us, type, ip, clock) with a watermark on ``clock``."""
    us = F.unix_micros("event_time")
    start = F.lit(_SLOW_FROM_US)
    slowed = F.when(us > start, start + F.shiftright(us - start, _SLOW_BITS)).otherwise(us)
    # Spark's watermark starts at the epoch; earlier events are not late for that.
    clock = F.timestamp_micros(F.greatest(slowed, F.lit(1_000)))
    trailing = f"{delay_ms + _set_back_us(horizon_us) // 1000} milliseconds"
    timed = events.withColumn("clock", clock).withWatermark("clock", trailing)
    if keep is not None:
        timed = timed.where(after_watermark(keep, "clock"))
    ip = F.col("ip") if "ip" in events.columns else F.lit(None).cast("string")
    return timed.select(
        F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("group"),
        F.col(key).alias("key"),
        F.col(id_col).alias("id"),
        us.alias("us"),
        F.col("event_type").alias("type"),
        ip.alias("ip"),
        "clock",
    )


# ---------------------------------------------------------------------------------------------
# Back-to-back failures of one key less than HORIZON_US apart.


def _pairs(key, new, old, clock):
    """What follows an event is final once the clock is past the next event, or HORIZON_US on. So
    events are released in order up to the clock, and a late one still counts if it comes after the
    last one released."""
    waiting, last = [], None
    if old:
        waiting = list(zip(old[1], old[0], old[2], old[3], strict=True))
        last = (old[5], old[4], old[6], old[7]) if old[4] is not None else None
    known = {e[1] for e in waiting}
    new = [e for e in new if e[1] not in known]
    out = []

    def release(events):
        nonlocal last
        for event in events:
            if last and last[2] == event[2] == "fail" and event[0] - last[0] < HORIZON_US:
                out.append((last[1], event[1], key, last[3], event[2]))
            last = event

    release(e for e in waiting if e[0] < clock)
    if last and last[0] + HORIZON_US <= clock:
        last = None
    late = [e for e in new if e[0] < clock and e[0] + HORIZON_US > clock]
    release([e for e in late if last is None or e[:2] > last[:2]])
    waiting = sorted([e for e in waiting + new if e[0] >= clock], key=lambda e: e[:2])
    if not waiting and not last:
        return out, None, None
    us, ids, types, ips = (list(x) for x in zip(*waiting, strict=True)) if waiting else ([], [], [], [])
    after = (ids, us, types, ips, *((last[1], last[0], last[2], last[3]) if last else (None,) * 4))
    return out, after, us[0] if waiting else last[0] + HORIZON_US


def consecutive_failures_stream(logins: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Pairs of adjacent 'fail' events of one user less than 2 s apart, from a stream of clean
    login events (login_id, user_id, ip, event_type, event_time); append mode."""
    ship_package(logins.sparkSession)
    keyed = _keyed_events(logins, "user_id", "login_id", delay_ms, HORIZON_US)
    columns = ["first_login_id", "next_login_id", "user_id", "ip", "event_type"]
    return keyed.groupBy("group").applyInPandasWithState(
        _each_key(_pairs, columns, HORIZON_US), PAIR_SCHEMA, PAIR_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


# ---------------------------------------------------------------------------------------------
# Flush-timer bursts: flush time = HORIZON_US + earliest failure in [t - HORIZON_US, t].


def _flush_us(times: list[int], us: int) -> int:
    """The flush time of a failure at ``us`` among the sorted ``times`` of its key."""
    at = bisect_left(times, us - HORIZON_US)
    return (min(times[at], us) if at < len(times) else us) + HORIZON_US


def _bursts(key, new, old, clock):
    """A burst is final once the clock is past its flush time. Failures stay for twice HORIZON_US,
    so that a late one finds the burst it belongs to, open or final."""
    kept, before = [], clock
    if old:
        ids, us, ips, before = old
        kept = list(zip(us, ids, ips, strict=True))
    known = {e[1] for e in kept}
    times = [e[0] for e in kept]
    for us, i, _, ip in new:
        if i not in known and _flush_us(times, us) >= clock:
            insort(times, us)
            kept.append((us, i, ip))
    kept.sort(key=lambda e: e[:2])

    bursts: dict[int, list] = {}
    for event in kept:
        bursts.setdefault(_flush_us(times, event[0]), []).append(event)
    out = [
        (events[0][1], key, events[0][2], events[0][0])
        for flush, events in bursts.items() if before <= flush < clock and len(events) > 1
    ]
    kept = [e for e in kept if e[0] + 2 * HORIZON_US >= clock]
    if not kept:
        return out, None, None
    flushes = [flush for flush in bursts if flush >= clock]
    after = ([e[1] for e in kept], [e[0] for e in kept], [e[2] for e in kept], clock)
    return out, after, min(flushes) if flushes else kept[-1][0] + 2 * HORIZON_US


def burst_alerts_stream(logins: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Burst alerts (first failure of each flush-timer burst of two or more) per user, from a
    stream of clean login events; append mode. Every event advances the clock, but only 'fail'
    events enter the bursts."""
    ship_package(logins.sparkSession)
    keyed = _keyed_events(logins, "user_id", "login_id", delay_ms, HORIZON_US, keep=F.col("event_type") == "fail")
    columns = ["login_id", "user_id", "ip", "event_time_us"]
    alerts = keyed.groupBy("group").applyInPandasWithState(
        _each_key(_bursts, columns, HORIZON_US), ALERT_SCHEMA, BURST_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts.select("login_id", "user_id", "ip", F.timestamp_micros("event_time_us").alias("event_time"))


# ---------------------------------------------------------------------------------------------
# Order payment outcomes: first pay after each create, success if under DEADLINE_US later.


def _outcomes(key, new, old, clock):
    """A create is settled once the clock is past its first pay or has reached its deadline. Creates
    and pays stay until DEADLINE_US after them: a late create still finds its pay, a late pay its
    open creates, and a repeated create is known."""
    creates: dict[int, tuple[int, bool]] = {}
    pays: dict[int, int] = {}
    if old:
        creates = dict(zip(old[0], zip(old[1], old[2], strict=True), strict=True))
        pays = dict(zip(old[3], old[4], strict=True))
    for us, i, kind, _ in new:
        if us + DEADLINE_US > clock:
            if kind == "create":
                creates.setdefault(i, (us, False))
            else:
                pays.setdefault(i, us)
    in_order = sorted((us, i) for i, us in pays.items())
    out, wakes = [], []
    for i, (us, settled) in creates.items():
        if settled:
            continue
        at = bisect_left(in_order, (us, i))
        paid_us, pay = in_order[at] if at < len(in_order) else (None, None)
        if pay is not None and paid_us < clock and paid_us - us < DEADLINE_US:
            out.append((i, key, "success", us, pay, paid_us))
        elif us + DEADLINE_US <= clock:
            out.append((i, key, "timeout", us, None, None))
        else:
            # The deadline itself is enough for a timeout, so wake when it is reached.
            due = us + DEADLINE_US - 1
            wakes.append(due if pay is None else min(paid_us, due))
            continue
        creates[i] = (us, True)
    creates = {i: c for i, c in creates.items() if c[0] + DEADLINE_US > clock}
    pays = {i: us for i, us in pays.items() if us + DEADLINE_US > clock}
    if not creates and not pays:
        return out, None, None
    after = (
        list(creates), [c[0] for c in creates.values()], [c[1] for c in creates.values()],
        list(pays), list(pays.values()),
    )
    latest = max([c[0] for c in creates.values()] + list(pays.values()))
    return out, after, min(wakes) if wakes else latest + DEADLINE_US


def payment_outcomes_stream(orders: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """One outcome per create ('success' with its pay, or 'timeout' once the deadline has passed
    in event time) from a stream of clean order events; append mode."""
    ship_package(orders.sparkSession)
    keep = F.col("event_type").isin("create", "pay")
    keyed = _keyed_events(orders, "order_id", "order_event_id", delay_ms, DEADLINE_US, keep)
    columns = ["create_event_id", "order_id", "outcome", "create_us", "pay_event_id", "pay_us"]
    outcomes = keyed.groupBy("group").applyInPandasWithState(
        _each_key(_outcomes, columns, DEADLINE_US), OUTCOME_SCHEMA, ORDER_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return outcomes.select(
        "create_event_id",
        "order_id",
        "outcome",
        F.timestamp_micros("create_us").alias("create_time"),
        "pay_event_id",
        F.timestamp_micros("pay_us").alias("pay_time"),
    )
