"""Login-failure detection jobs.

Two detectors with deliberately different rules:

- *bursts*: failures of one key are buffered and every failure sets a flush timer 2 s after
  itself; each firing timer empties the buffer and alerts on its first failure if it held two or
  more. Successes are removed first and never break a burst.
- *consecutive failures*: two adjacent events of one key, both failures, less than 2 s apart;
  any other event between them breaks the pair.

Both read the clean login events (one row per login_id, user and time present; event types
compared verbatim, so only 'fail' is a failure) and order events by (event_time, login_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.functions.timeutil import hour_start, micros_between, utc_day
from userpulse.operators import ingest, sequences
from userpulse.operators.disorder import arrival_high_water
from userpulse.operators.graphs import components
from userpulse.plans import feeds
from userpulse.session import saved
from userpulse.sources.tables import read_table

# Flush-timer delay of the burst detector, and the pair horizon of the consecutive detector.
HORIZON_MICROS = 2_000_000
# A burst alerts when it holds at least this many failures.
MIN_FAILURES = 2

FAIL = "fail"


def login_bursts(logins: DataFrame, key: str = "user_id", within_micros: int = HORIZON_MICROS) -> DataFrame:
    """Bursts of ``MIN_FAILURES`` or more failures per ``key``, from clean login events.

    Columns: ``key``, failures, first (struct event_time, login_id, user_id, ip), last_time,
    and, when keyed by anything but the account, users (distinct accounts in the burst).
    """
    users = [] if key == "user_id" else [F.count_distinct("user_id").alias("users")]
    last = F.max(F.struct(F.col("event_time"), F.col("login_id"))).alias("last")
    failures = logins.where((F.col("event_type") == FAIL) & F.col(key).isNotNull())
    return sequences.bursts(
        failures,
        [key],
        "event_time",
        "login_id",
        within_micros,
        MIN_FAILURES,
        first_fields=[c for c in ("user_id", "ip") if c != key],
        extra_aggs=[last, *users],
    )


def failure_pairs(logins: DataFrame, key: str = "user_id", within_micros: int = HORIZON_MICROS) -> DataFrame:
    """Adjacent failure pairs per ``key``: each first failure with struct ``next`` (login_id,
    user_id, event_type, ...) of the failure right after it."""
    events = logins.where(F.col(key).isNotNull())
    is_fail = F.col("event_type") == FAIL
    fields = [c for c in ("user_id", "ip", "event_type") if c != key]
    return sequences.adjacent_pairs(events, [key], "event_time", "login_id", is_fail, is_fail, within_micros, fields)


def login_fail_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per burst of two or more failures of a user: its first failure."""
    found = login_bursts(feeds.logins(spark, tables_dir))
    return found.select(
        F.col("first.login_id").alias("login_id"),
        "user_id",
        F.col("first.ip").alias("ip"),
        F.col("first.event_time").alias("event_time"),
    )


def login_fail_burst_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every burst of two or more failures of a user, with its size and time span."""
    found = login_bursts(feeds.logins(spark, tables_dir))
    return found.select(
        F.col("first.login_id").alias("first_login_id"),
        "user_id",
        F.col("first.event_time").alias("first_time"),
        "last_time",
        "failures",
    )


def login_fail_bursts_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst alerts keyed by client IP: failures against any account from one address."""
    found = login_bursts(feeds.logins(spark, tables_dir), key="ip")
    return found.select(
        F.col("first.login_id").alias("login_id"),
        "ip",
        F.col("first.user_id").alias("user_id"),
        F.col("first.event_time").alias("event_time"),
        "failures",
        "users",
    )


# Four numbers joined by dots, and nothing else.
IPV4 = r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z"


def with_network(logins: DataFrame) -> DataFrame:
    """Add ``network``, the /24 network of an IPv4 ``ip``, and ``host``, its last number, which tells
    addresses of a network apart however they are written. Both are null for other addresses."""
    numbers = F.when(F.col("ip").rlike(IPV4), F.split("ip", r"\.").try_cast("array<int>"))
    located = logins.withColumn("_n", numbers).withColumn("_n", F.when(F.array_max("_n") <= 255, F.col("_n")))
    network = F.when(F.col("_n").isNotNull(), F.concat(F.array_join(F.slice("_n", 1, 3), "."), F.lit(".0/24")))
    return located.withColumns({"network": network, "host": F.get("_n", F.lit(3))}).drop("_n")


def subnet_bursts(logins: DataFrame, within_micros: int = HORIZON_MICROS) -> DataFrame:
    """Bursts of ``MIN_FAILURES`` or more failures from one IPv4 /24 network, from clean login
    events; see ``login_bursts_by_subnet``. Other addresses are left out."""
    located = with_network(logins.where(F.col("event_type") == FAIL)).where(F.col("network").isNotNull())
    counts = [F.count_distinct("host").alias("addresses"), F.count_distinct("user_id").alias("users")]
    return sequences.bursts(
        located, ["network"], "event_time", "login_id", within_micros, MIN_FAILURES, ["ip", "user_id"], counts)


def _gateway_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clean_logins(read_table(spark, tables_dir, "gateway_logins", ["login_id", *ingest.LOGIN_COLUMNS]))


def login_bursts_by_subnet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst alerts per /24 network of the gateway's client addresses: attacks spread over
    neighbouring addresses, with the numbers of addresses and accounts in each."""
    return subnet_bursts(_gateway_logins(spark, tables_dir)).select(
        F.col("first.login_id").alias("login_id"),
        "network",
        F.col("first.ip").alias("ip"),
        F.col("first.user_id").alias("user_id"),
        F.col("first.event_time").alias("event_time"),
        "failures",
        "addresses",
        "users",
    )


# Failures of one account or network at most so far apart belong to the same attack.
CAMPAIGN_GAP_MICROS = 60_000_000


def attack_campaigns(
    logins: DataFrame,
    gap_micros: int = CAMPAIGN_GAP_MICROS,
    target_rows: int = sequences.DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Failed logins from clean login events, grouped into campaigns; see ``login_attack_campaigns``.

    Each failure lies in one run of its account and one of its network. Campaigns are the connected
    components of these runs, which are far fewer than the pairs of failures close to each other.
    """
    failures = with_network(logins.where(F.col("event_type") == FAIL)).drop("ip", "event_type")
    for key in ("user_id", "network"):
        failures = sequences.runs(failures, key, "event_time", "login_id", gap_micros, f"{key}_run", target_rows)
    failures = saved(failures, "failures")
    found = components(failures.select(F.col("user_id_run").alias("a"), F.col("network_run").alias("b")))
    # A run that no other one is connected to is a campaign by itself.
    grouped = failures.join(found.withColumnRenamed("id", "user_id_run"), "user_id_run", "left").groupBy(
        F.coalesce("component", "user_id_run").alias("_campaign"))
    return grouped.agg(
        F.min("login_id").alias("campaign_id"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("network").alias("networks"),
        F.count_distinct("network", "host").alias("addresses"),
    ).where(F.col("failures") >= MIN_FAILURES).drop("_campaign")


def login_attack_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack campaigns among the gateway's failed logins: an attacker who changes networks or accounts
    is followed from one to the other, as long as no pause exceeds a minute."""
    return attack_campaigns(_gateway_logins(spark, tables_dir))


def consecutive_login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair of back-to-back failures of one user less than 2 s apart."""
    pairs = failure_pairs(feeds.logins(spark, tables_dir))
    return pairs.select(
        F.col("login_id").alias("first_login_id"),
        F.col("next.login_id").alias("next_login_id"),
        "user_id",
        "ip",
        F.col("next.event_type").alias("event_type"),
    )


def consecutive_failures_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-to-back failures from one IP less than 2 s apart, whichever accounts they target."""
    pairs = failure_pairs(feeds.logins(spark, tables_dir), key="ip")
    return pairs.select(
        F.col("login_id").alias("first_login_id"),
        F.col("next.login_id").alias("next_login_id"),
        "ip",
        F.col("user_id").alias("first_user_id"),
        F.col("next.user_id").alias("next_user_id"),
    )


# Arrival-order model of the burst detector's timers: the watermark after each arrival is the
# latest event time read so far less 1 ms, and a timer fires when the watermark reaches it.
WATERMARK_LAG_MICROS = 1_000
# Arrival position standing for the end of the input.
END_OF_INPUT = 9_223_372_036_854_775_807


def timer_bursts_as_arrived(
    logins: DataFrame, within_micros: int = HORIZON_MICROS, target_rows: int = sequences.DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Bursts as the flush timers of a per-user buffer fire when events are read in arrival
    order (login_id) under an ascending watermark, late events included.

    Each failure joins its user's buffer on arrival and sets a timer ``within`` after its event
    time. A timer fires at the first arrival that lifts the watermark to it; one set when the
    watermark had already passed it fires at the next lift of the watermark; at the end of the
    input every timer fires. A firing empties the whole buffer, so a failure is flushed by the
    first firing of its user at or after its own arrival, and failures flushed together form a
    burst; its alert is the buffer's head, the earliest arrival.

    Scans compute this without joins: the next arrival that sets a new high event time,
    the first arrival at or past each timer, and per user the first firing at or after each
    failure. A scan reads its input several times, so each one's result is stored in the shared folder
    for the next. Columns: user_id, failures, first (struct login_id, ip, event_time).
    """
    events = saved(logins.withColumn("_us", F.unix_micros("event_time")), "arrivals")
    highs = arrival_high_water(events, ["login_id"], "login_id", "_us", "_high", target_rows)
    lifts = highs.withColumn("_lift", F.col("_high").isNull() | (F.col("_us") > F.col("_high")))
    lifts = saved(lifts.drop("_high").withColumn("_stream", F.lit(0)), "arrivals")
    with_next_lift = saved(sequences.keyed_scan(
        lifts, ["_stream"], "login_id", ["login_id"],
        F.when(F.col("_lift"), F.col("login_id")), "min", True, "_next_lift", target_rows,
    ), "arrivals")

    failures = with_next_lift.where(F.col("event_type") == FAIL)
    fire_at_us = F.col("_us") + F.lit(within_micros + WATERMARK_LAG_MICROS)
    probes = failures.select(
        "_stream", "login_id", "user_id", "ip", "event_time", "_next_lift",
        fire_at_us.alias("_sort"), F.lit(0).alias("_kind"),
    )
    readings = with_next_lift.select("_stream", "login_id", F.col("_us").alias("_sort"), F.lit(1).alias("_kind"))
    reached = sequences.keyed_scan(
        probes.unionByName(readings, allowMissingColumns=True),
        ["_stream"], "_sort", ["_sort", "_kind", "login_id"],
        F.when(F.col("_kind") == 1, F.col("login_id")), "min", True, "_reached", target_rows,
    ).where(F.col("_kind") == 0)

    # A timer still pending at the end of the input fires there; such firings get no row, and a
    # failure with no firing at or after its arrival is flushed at the end of the input.
    fire = F.when(F.col("_reached") > F.col("login_id"), F.col("_reached")).when(
        F.col("_reached").isNotNull(), F.col("_next_lift")
    )
    timed = saved(reached.select("user_id", "login_id", "ip", "event_time", fire.alias("_fire")), "timers")
    arrivals = timed.select("user_id", "login_id", "ip", "event_time", F.col("login_id").alias("_pos"), F.lit(0).alias("_kind"))
    firings = timed.where(F.col("_fire").isNotNull()).select(
        "user_id", "login_id", F.col("_fire").alias("_pos"), F.lit(1).alias("_kind")
    )
    flushed = sequences.keyed_scan(
        arrivals.unionByName(firings, allowMissingColumns=True),
        ["user_id"], "_pos", ["_pos", "_kind", "login_id"],
        F.when(F.col("_kind") == 1, F.col("_pos")), "min", True, "_flush", target_rows,
    ).where(F.col("_kind") == 0)

    flush = F.coalesce(F.col("_flush"), F.lit(END_OF_INPUT)).alias("_flush")
    return flushed.groupBy("user_id", flush).agg(
        F.count(F.lit(1)).alias("failures"),
        F.min(F.struct("login_id", "ip", "event_time")).alias("first"),
    )


def login_fail_bursts_as_arrived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burst alerts as the flush timers fire when the watermark lags behind arrivals."""
    found = timer_bursts_as_arrived(feeds.logins(spark, tables_dir))
    return found.where(F.col("failures") >= MIN_FAILURES).select(
        F.col("first.login_id").alias("login_id"),
        "user_id",
        F.col("first.ip").alias("ip"),
        F.col("first.event_time").alias("event_time"),
    )


# A success this soon after a burst's last failure marks the account as possibly taken over.
TAKEOVER_WINDOW_MICROS = 60_000_000


def takeover_suspects(logins: DataFrame, window_micros: int = TAKEOVER_WINDOW_MICROS) -> DataFrame:
    """Bursts of failures followed by a success of the same user less than ``window_micros``
    after the burst's last failure: the first such success, found by a keyed scan over burst
    ends and successes in (event_time, login_id) order."""
    found = login_bursts(logins)
    ends = found.select(
        "user_id",
        F.unix_micros(F.col("last.event_time")).alias("_us"),
        F.col("last.login_id").alias("login_id"),
        F.lit(False).alias("_success"),
        F.col("first.login_id").alias("first_login_id"),
        "failures",
    )
    successes = logins.where(F.col("event_type") == "success").select(
        "user_id", F.unix_micros("event_time").alias("_us"), "login_id", F.lit(True).alias("_success")
    )
    scanned = sequences.next_match(
        ends.unionByName(successes, allowMissingColumns=True),
        ["user_id"], "_us", ["_us", "login_id"], F.col("_success"), [], "next",
    )
    soon = (~F.col("_success")) & (micros_between(F.col("_us"), F.col("next._us")) < window_micros)
    return scanned.where(soon).select(
        "first_login_id",
        "user_id",
        "failures",
        F.col("next.login_id").alias("success_login_id"),
        F.timestamp_micros(F.col("next._us")).alias("success_time"),
        ((F.col("next._us") - F.col("_us")) / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
    )


def login_takeover_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of two or more failed logins followed within 60 s by a successful login of the same
    account: possible account takeovers."""
    return takeover_suspects(feeds.logins(spark, tables_dir))


def login_alerts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC day: burst alerts (by alert time) and failure pairs (by first event)."""
    logins = feeds.logins(spark, tables_dir)
    alerts = login_bursts(logins).select(
        "user_id", utc_day(F.col("first.event_time")).alias("day"), F.lit(1).alias("b"), F.lit(0).alias("p")
    )
    pairs = failure_pairs(logins).select(
        "user_id", utc_day(F.col("event_time")).alias("day"), F.lit(0).alias("b"), F.lit(1).alias("p")
    )
    return (
        alerts.unionByName(pairs)
        .groupBy("user_id", "day")
        .agg(F.sum("b").cast("bigint").alias("bursts"), F.sum("p").cast("bigint").alias("pairs"))
    )


def login_failure_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client IP and UTC clock hour: attempts, failures, distinct accounts and failure share."""
    logins = feeds.logins(spark, tables_dir).where(F.col("ip").isNotNull())
    counted = logins.groupBy("ip", hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("event_type") == FAIL).alias("failures"),
        F.count_distinct("user_id").alias("users"),
    )
    return counted.withColumn("fail_share", F.col("failures") / F.col("attempts"))


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL, written with a RANGE frame and lead() over whole keys.

_BURSTS_CTE = (
    feeds.LOGIN_CTE
    + """,
fails AS (SELECT * FROM clean_logins WHERE event_type = 'fail'),
flushed AS (
  SELECT *, min(event_time) OVER (PARTITION BY {key} ORDER BY event_time
                                  RANGE BETWEEN INTERVAL 2 SECOND PRECEDING AND CURRENT ROW)
            + INTERVAL 2 SECOND AS flush
  FROM fails WHERE {key} IS NOT NULL
),
grouped AS (
  SELECT *, row_number() OVER (PARTITION BY {key}, flush ORDER BY event_time, login_id) AS rn,
         count(*) OVER (PARTITION BY {key}, flush) AS n,
         max(event_time) OVER (PARTITION BY {key}, flush) AS last_time
  FROM flushed
),
burst AS (SELECT * FROM grouped WHERE rn = 1 AND n >= 2)
"""
)

LOGIN_FAIL_BURSTS_SQL = _BURSTS_CTE.format(key="user_id") + "SELECT login_id, user_id, ip, event_time FROM burst"

LOGIN_FAIL_BURST_GROUPS_SQL = _BURSTS_CTE.format(key="user_id") + (
    "SELECT login_id AS first_login_id, user_id, event_time AS first_time, last_time, n AS failures FROM burst"
)

LOGIN_FAIL_BURSTS_BY_IP_SQL = _BURSTS_CTE.format(key="ip") + """
SELECT b.login_id, b.ip, b.user_id, b.event_time, b.n AS failures,
       (SELECT count(DISTINCT f.user_id) FROM flushed f WHERE f.ip = b.ip AND f.flush = b.flush) AS users
FROM burst b
"""

_PAIRS_CTE = (
    feeds.LOGIN_CTE
    + """,
nexts AS (
  SELECT *, lead(login_id) OVER w AS next_login_id, lead(event_type) OVER w AS next_type,
         lead(event_time) OVER w AS next_time, lead(user_id) OVER w AS next_user_id
  FROM clean_logins WHERE {key} IS NOT NULL
  WINDOW w AS (PARTITION BY {key} ORDER BY event_time, login_id)
),
pairs AS (
  SELECT * FROM nexts
  WHERE event_type = 'fail' AND next_type = 'fail' AND next_time - event_time < INTERVAL 2 SECOND
)
"""
)

CONSECUTIVE_LOGIN_FAILURES_SQL = _PAIRS_CTE.format(key="user_id") + """
SELECT login_id AS first_login_id, next_login_id, user_id, ip, next_type AS event_type FROM pairs
"""

CONSECUTIVE_FAILURES_BY_IP_SQL = _PAIRS_CTE.format(key="ip") + """
SELECT login_id AS first_login_id, next_login_id, ip, user_id AS first_user_id, next_user_id FROM pairs
"""

LOGIN_ALERTS_DAILY_SQL = """
WITH b AS ({bursts}), p AS ({pairs}),
u AS (
  SELECT user_id, CAST(event_time AS DATE) AS day, 1 AS b, 0 AS p FROM b
  UNION ALL
  SELECT user_id, CAST(first_time AS DATE) AS day, 0, 1 FROM p
)
SELECT user_id, day, CAST(sum(b) AS BIGINT) AS bursts, CAST(sum(p) AS BIGINT) AS pairs
FROM u GROUP BY user_id, day
""".format(
    bursts=LOGIN_FAIL_BURSTS_SQL,
    pairs=_PAIRS_CTE.format(key="user_id") + "SELECT user_id, event_time AS first_time FROM pairs",
)

LOGIN_FAILURE_RATE_HOURLY_SQL = feeds.LOGIN_CTE + """
SELECT ip, date_trunc('hour', event_time) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'fail') AS failures, count(DISTINCT user_id) AS users,
       (count(*) FILTER (WHERE event_type = 'fail')) / count(*) AS fail_share
FROM clean_logins WHERE ip IS NOT NULL
GROUP BY ip, date_trunc('hour', event_time)
"""

LOGIN_BURSTS_BY_SUBNET_SQL = r"""
WITH clean AS (
  SELECT DISTINCT login_id, user_id, ip, make_timestamp(event_time * 1000000) AS event_time
  FROM gateway_logins
  WHERE event_type = 'fail' AND user_id IS NOT NULL AND event_time BETWEEN -9223372036854 AND 9223372036854
    AND regexp_matches(ip, '\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z')
),
numbers AS (SELECT *, [CAST(x AS INTEGER) FOR x IN string_split(ip, '.')] AS n FROM clean),
located AS (
  SELECT *, n[1] || '.' || n[2] || '.' || n[3] || '.0/24' AS network FROM numbers WHERE list_max(n) <= 255
),
flushed AS (
  SELECT *, min(event_time) OVER (PARTITION BY network ORDER BY event_time
                                  RANGE BETWEEN INTERVAL 2 SECOND PRECEDING AND CURRENT ROW) AS flush
  FROM located
),
burst AS (
  SELECT network, min({'t': event_time, 'id': login_id, 'ip': ip, 'u': user_id}) AS f, count(*) AS failures,
         count(DISTINCT n[4]) AS addresses, count(DISTINCT user_id) AS users
  FROM flushed GROUP BY network, flush HAVING count(*) >= 2
)
SELECT f.id AS login_id, network, f.ip AS ip, f.u AS user_id, f.t AS event_time, failures, addresses, users FROM burst
"""

LOGIN_ATTACK_CAMPAIGNS_SQL = r"""
WITH RECURSIVE failed AS (
  SELECT DISTINCT login_id, user_id, event_time AS secs,
    CASE WHEN regexp_matches(ip, '\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z')
         THEN [CAST(x AS INTEGER) FOR x IN string_split(ip, '.')] END AS n
  FROM gateway_logins
  WHERE event_type = 'fail' AND user_id IS NOT NULL AND event_time BETWEEN -9223372036854 AND 9223372036854
),
located AS (SELECT login_id, user_id, secs, CASE WHEN list_max(n) <= 255 THEN n END AS n FROM failed),
near AS (
  SELECT a.login_id AS a, b.login_id AS b FROM located a JOIN located b
    ON a.user_id = b.user_id AND abs(a.secs - b.secs) <= 60
  UNION
  SELECT a.login_id, b.login_id FROM located a JOIN located b ON a.n[1:3] = b.n[1:3] AND abs(a.secs - b.secs) <= 60
),
reached AS (
  SELECT login_id AS start, login_id AS id FROM located
  UNION
  SELECT start, b FROM reached JOIN near ON a = id
),
campaign AS (SELECT id AS login_id, min(start) AS campaign_id FROM reached GROUP BY id)
SELECT campaign_id, make_timestamp(min(secs) * 1000000) AS first_time, make_timestamp(max(secs) * 1000000) AS last_time,
       count(*) AS failures, count(DISTINCT user_id) AS users, count(DISTINCT n[1:3]) AS networks,
       count(DISTINCT n) AS addresses
FROM located JOIN campaign USING (login_id) GROUP BY campaign_id HAVING count(*) >= 2
"""

LOGIN_TAKEOVER_SUSPECTS_SQL = _BURSTS_CTE.format(key="user_id") + """,
ends AS (
  SELECT g.user_id, g.flush, g.login_id AS last_id, g.event_time AS last_time, b.login_id AS first_login_id, b.n AS failures
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, flush ORDER BY event_time DESC, login_id DESC) AS rd
        FROM grouped WHERE n >= 2) g
  JOIN burst b ON b.user_id = g.user_id AND b.flush = g.flush
  WHERE g.rd = 1
),
cand AS (
  SELECT e.*, s.login_id AS success_login_id, s.event_time AS success_time,
         row_number() OVER (PARTITION BY e.first_login_id ORDER BY s.event_time, s.login_id) AS r
  FROM ends e JOIN clean_logins s
    ON s.user_id = e.user_id AND s.event_type = 'success'
   AND (s.event_time > e.last_time OR (s.event_time = e.last_time AND s.login_id > e.last_id))
)
SELECT first_login_id, user_id, failures, success_login_id, success_time,
       CAST(epoch(success_time) - epoch(last_time) AS BIGINT) AS gap_seconds
FROM cand WHERE r = 1 AND success_time - last_time < INTERVAL 60 SECOND
"""
