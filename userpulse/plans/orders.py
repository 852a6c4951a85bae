"""Order payment jobs: which creates were paid within the deadline, and related audits.

For each create, its pay is the first pay of the same order after it in (event_time,
order_event_id) order, skipping other events; it succeeds if that pay is less than 15 minutes
later, and times out otherwise. Each create gets exactly one outcome, two creates may share one
pay, and a later pay does not undo a timeout. Events are the clean order events (one row per
order_event_id, order and time present; event types compared verbatim).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userpulse.functions.timeutil import MICROS_PER_SECOND, hour_start, micros_between, utc_day, whole_seconds_between
from userpulse.operators import sequences
from userpulse.operators.disorder import arrival_high_water
from userpulse.plans import feeds
from userpulse.session import work_dir

# Payment deadline after a create.
DEADLINE_MICROS = 15 * 60 * MICROS_PER_SECOND

LATENCY_PERCENTILES = [50, 90, 95, 99]

CREATE, PAY = "create", "pay"
SUCCESS, TIMEOUT = "success", "timeout"

OUTCOME_COLUMNS = ["create_event_id", "order_id", "outcome", "create_time", "pay_event_id", "pay_time"]


def payment_outcomes(orders: DataFrame, deadline_micros: int = DEADLINE_MICROS) -> DataFrame:
    """One row per create: OUTCOME_COLUMNS plus ``next_pay`` (struct order_event_id, event_time
    of the first later pay at any distance, or null)."""
    relevant = orders.where(F.col("event_type").isin(CREATE, PAY))
    followed = sequences.first_following(
        relevant,
        ["order_id"],
        "event_time",
        "order_event_id",
        F.col("event_type") == CREATE,
        F.col("event_type") == PAY,
        ["event_time"],
    )
    paid = F.coalesce(micros_between(F.col("_us"), F.col("next._us")) < deadline_micros, F.lit(False))
    return followed.select(
        F.col("order_event_id").alias("create_event_id"),
        "order_id",
        F.when(paid, F.lit(SUCCESS)).otherwise(F.lit(TIMEOUT)).alias("outcome"),
        F.col("event_time").alias("create_time"),
        F.when(paid, F.col("next.order_event_id")).alias("pay_event_id"),
        F.when(paid, F.col("next.event_time")).alias("pay_time"),
        F.col("next").alias("next_pay"),
    )


def on_time_events(orders: DataFrame) -> DataFrame:
    """The order events an ascending-watermark stream keeps when read in arrival order
    (order_event_id): an event whose time is before the latest event time already read is late
    and dropped, whatever its type."""
    marked = arrival_high_water(orders, ["order_event_id"], "order_event_id", "event_time")
    kept = marked.where(F.col("high_time").isNull() | (F.col("event_time") >= F.col("high_time")))
    return kept.drop("high_time")


def order_outcomes_as_arrived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order outcomes as a job with an ascending watermark emits them when events arrive out of
    order: late events are dropped before matching, so a late pay leaves its create timed out
    and a late create gets no outcome. At the end of the input every open deadline expires."""
    return payment_outcomes(on_time_events(feeds.orders(spark, tables_dir))).select(*OUTCOME_COLUMNS)


def order_payment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each create, 'success' if paid within 15 minutes, else 'timeout'."""
    return payment_outcomes(feeds.orders(spark, tables_dir)).select(*OUTCOME_COLUMNS)


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two outputs of the timeout job: (successes, timeouts)."""
    return outcomes.where(F.col("outcome") == SUCCESS), outcomes.where(F.col("outcome") == TIMEOUT)


def orders_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates paid within 15 minutes: the main output of the timeout job."""
    paid, _ = split_outcomes(order_payment_outcomes(spark, tables_dir))
    return paid.select("create_event_id", "order_id", "outcome")


def orders_timed_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates not paid within 15 minutes: the side output of the timeout job."""
    _, timed_out = split_outcomes(order_payment_outcomes(spark, tables_dir))
    return timed_out.select("create_event_id", "order_id", "outcome")


def write_outcomes(outcomes: DataFrame, success_path: str, timeout_path: str) -> None:
    """Write successes and timeouts to their own Parquet destinations, replacing earlier runs.

    The outcomes are persisted once so that both writes read the same computed rows.
    """
    outcomes = outcomes.persist()
    try:
        paid, timed_out = split_outcomes(outcomes)
        paid.write.mode("overwrite").parquet(success_path)
        timed_out.write.mode("overwrite").parquet(timeout_path)
    finally:
        outcomes.unpersist()


def order_outcomes_written(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write outcomes to a success and a timeout destination below ``out_dir`` (default: the
    cluster's checkpoint folder) and report the rows each destination holds."""
    base = (out_dir or f"{work_dir(spark)}/order_outcomes").rstrip("/")
    paths = {SUCCESS: f"{base}/{SUCCESS}", TIMEOUT: f"{base}/{TIMEOUT}"}
    write_outcomes(order_payment_outcomes(spark, tables_dir), paths[SUCCESS], paths[TIMEOUT])
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(outcome).alias("outcome"), "rows_written"
        )
        for outcome, path in paths.items()
    ]
    return counts[0].unionByName(counts[1]).where(F.col("rows_written") > 0)


def timed_out_then_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates that timed out but were paid later anyway: the late pay and its delay."""
    outcomes = payment_outcomes(feeds.orders(spark, tables_dir))
    late = outcomes.where((F.col("outcome") == TIMEOUT) & F.col("next_pay").isNotNull())
    return late.select(
        "create_event_id",
        "order_id",
        "create_time",
        F.col("next_pay.order_event_id").alias("pay_event_id"),
        F.col("next_pay.event_time").alias("pay_time"),
        whole_seconds_between(F.col("create_time"), F.col("next_pay.event_time")).alias("delay_seconds"),
    )


def order_create_next_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates whose very next event of the order is a pay less than 15 minutes later."""
    pairs = sequences.adjacent_pairs(
        feeds.orders(spark, tables_dir),
        ["order_id"],
        "event_time",
        "order_event_id",
        F.col("event_type") == CREATE,
        F.coalesce(F.col("event_type") == PAY, F.lit(False)),
        DEADLINE_MICROS,
        ["event_time"],
    )
    return pairs.select(
        F.col("order_event_id").alias("create_event_id"),
        F.col("next.order_event_id").alias("pay_event_id"),
        "order_id",
        whole_seconds_between(F.col("event_time"), F.col("next.event_time")).alias("gap_seconds"),
    )


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pays with no create of the same order before them, at any distance."""
    relevant = feeds.orders(spark, tables_dir).where(F.col("event_type").isin(CREATE, PAY))
    found = sequences.last_preceding(
        relevant,
        ["order_id"],
        "event_time",
        "order_event_id",
        F.col("event_type") == PAY,
        F.col("event_type") == CREATE,
        [],
    )
    return found.where(F.col("prev").isNull()).select(
        F.col("order_event_id").alias("pay_event_id"), "order_id", F.col("event_time").alias("pay_time")
    )


def repeat_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pays that follow an earlier pay of the same order: possible double charges."""
    pays = feeds.orders(spark, tables_dir).where(F.col("event_type") == PAY)
    found = sequences.last_preceding(
        pays, ["order_id"], "event_time", "order_event_id", F.lit(True), F.lit(True), ["event_time"]
    )
    return found.where(F.col("prev").isNotNull()).select(
        F.col("order_event_id").alias("pay_event_id"),
        "order_id",
        F.col("event_time").alias("pay_time"),
        F.col("prev.order_event_id").alias("previous_pay_event_id"),
        whole_seconds_between(F.col("prev.event_time"), F.col("event_time")).alias("gap_seconds"),
    )


def order_outcomes_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC clock hour of creation: creates, successes, timeouts and payment speed."""
    outcomes = order_payment_outcomes(spark, tables_dir)
    success = F.col("outcome") == SUCCESS
    pay_seconds = F.when(success, whole_seconds_between(F.col("create_time"), F.col("pay_time")))
    counted = outcomes.groupBy(hour_start(F.col("create_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count_if(success).alias("successes"),
        F.count_if(~success).alias("timeouts"),
        F.avg(pay_seconds).alias("avg_pay_seconds"),
        F.max(pay_seconds).alias("max_pay_seconds"),
    )
    return counted.select(
        "hour_start",
        "creates",
        "successes",
        "timeouts",
        (F.col("timeouts") / F.col("creates")).alias("timeout_share"),
        "avg_pay_seconds",
        "max_pay_seconds",
    )


def order_payment_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of creation: exact percentiles of the seconds from a create to its pay, over all
    creates paid in time. Delays are whole seconds below the deadline, so Spark combines them into few
    counted values before the shuffle."""
    outcomes = order_payment_outcomes(spark, tables_dir).where(F.col("outcome") == SUCCESS)
    delay = whole_seconds_between(F.col("create_time"), F.col("pay_time"))
    daily = outcomes.groupBy(utc_day(F.col("create_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("successes"),
        F.percentile(delay, [p / 100 for p in LATENCY_PERCENTILES]).alias("_p"),
    )
    return daily.select(
        "day", "successes", *[F.col("_p")[i].alias(f"p{p}_seconds") for i, p in enumerate(LATENCY_PERCENTILES)]
    )


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL, written with whole-key window frames and NOT EXISTS.

_OUTCOMES_CTE = (
    feeds.ORDER_CTE
    + """,
cp AS (SELECT * FROM clean_orders WHERE event_type IN ('create', 'pay')),
nexts AS (
  SELECT *, first_value(CASE WHEN event_type = 'pay' THEN {'id': order_event_id, 't': event_time} END
                        IGNORE NULLS) OVER (PARTITION BY order_id ORDER BY event_time, order_event_id
                                            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
  FROM cp
),
outcomes AS (
  SELECT order_event_id AS create_event_id, order_id,
         CASE WHEN np.t - event_time < INTERVAL 900 SECOND THEN 'success' ELSE 'timeout' END AS outcome,
         event_time AS create_time,
         CASE WHEN np.t - event_time < INTERVAL 900 SECOND THEN np.id END AS pay_event_id,
         CASE WHEN np.t - event_time < INTERVAL 900 SECOND THEN np.t END AS pay_time,
         np.id AS next_pay_id, np.t AS next_pay_time
  FROM nexts WHERE event_type = 'create'
)
"""
)

ORDER_PAYMENT_OUTCOMES_SQL = _OUTCOMES_CTE + (
    "SELECT create_event_id, order_id, outcome, create_time, pay_event_id, pay_time FROM outcomes"
)

ORDERS_PAID_SQL = _OUTCOMES_CTE + "SELECT create_event_id, order_id, outcome FROM outcomes WHERE outcome = 'success'"

ORDERS_TIMED_OUT_SQL = _OUTCOMES_CTE + (
    "SELECT create_event_id, order_id, outcome FROM outcomes WHERE outcome = 'timeout'"
)

ORDER_OUTCOMES_WRITTEN_SQL = _OUTCOMES_CTE + (
    "SELECT outcome, count(*) AS rows_written FROM outcomes GROUP BY outcome"
)

TIMED_OUT_THEN_PAID_SQL = _OUTCOMES_CTE + """
SELECT create_event_id, order_id, create_time, next_pay_id AS pay_event_id, next_pay_time AS pay_time,
       CAST(epoch(next_pay_time) - epoch(create_time) AS BIGINT) AS delay_seconds
FROM outcomes WHERE outcome = 'timeout' AND next_pay_id IS NOT NULL
"""

ORDER_CREATE_NEXT_PAY_SQL = feeds.ORDER_CTE + """,
nexts AS (
  SELECT *, lead(order_event_id) OVER w AS next_id, lead(event_type) OVER w AS next_type,
         lead(event_time) OVER w AS next_time
  FROM clean_orders WINDOW w AS (PARTITION BY order_id ORDER BY event_time, order_event_id)
)
SELECT order_event_id AS create_event_id, next_id AS pay_event_id, order_id,
       CAST(epoch(next_time) - epoch(event_time) AS BIGINT) AS gap_seconds
FROM nexts
WHERE event_type = 'create' AND next_type = 'pay' AND next_time - event_time < INTERVAL 900 SECOND
"""

ORPHAN_PAYMENTS_SQL = feeds.ORDER_CTE + """
SELECT p.order_event_id AS pay_event_id, p.order_id, p.event_time AS pay_time
FROM clean_orders p
WHERE p.event_type = 'pay' AND NOT EXISTS (
  SELECT 1 FROM clean_orders c
  WHERE c.order_id = p.order_id AND c.event_type = 'create'
    AND (c.event_time < p.event_time OR (c.event_time = p.event_time AND c.order_event_id < p.order_event_id))
)
"""

REPEAT_PAYMENTS_SQL = feeds.ORDER_CTE + """,
pays AS (
  SELECT *, lag(order_event_id) OVER w AS prev_id, lag(event_time) OVER w AS prev_time
  FROM clean_orders WHERE event_type = 'pay'
  WINDOW w AS (PARTITION BY order_id ORDER BY event_time, order_event_id)
)
SELECT order_event_id AS pay_event_id, order_id, event_time AS pay_time, prev_id AS previous_pay_event_id,
       CAST(epoch(event_time) - epoch(prev_time) AS BIGINT) AS gap_seconds
FROM pays WHERE prev_id IS NOT NULL
"""

ORDER_OUTCOMES_HOURLY_SQL = _OUTCOMES_CTE + """
SELECT date_trunc('hour', create_time) AS hour_start, count(*) AS creates,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
       (count(*) FILTER (WHERE outcome = 'timeout')) / count(*) AS timeout_share,
       avg(CASE WHEN outcome = 'success' THEN epoch(pay_time) - epoch(create_time) END) AS avg_pay_seconds,
       CAST(max(CASE WHEN outcome = 'success' THEN epoch(pay_time) - epoch(create_time) END) AS BIGINT)
         AS max_pay_seconds
FROM outcomes GROUP BY 1
"""

ORDER_PAYMENT_LATENCY_SQL = _OUTCOMES_CTE + """,
delays AS (
  SELECT CAST(create_time AS DATE) AS day, CAST(epoch(pay_time) - epoch(create_time) AS DOUBLE) AS s
  FROM outcomes WHERE outcome = 'success'
)
SELECT day, count(*) AS successes, quantile_cont(s, 0.5) AS p50_seconds, quantile_cont(s, 0.9) AS p90_seconds,
       quantile_cont(s, 0.95) AS p95_seconds, quantile_cont(s, 0.99) AS p99_seconds
FROM delays GROUP BY day
"""

ORDER_OUTCOMES_AS_ARRIVED_SQL = _OUTCOMES_CTE.replace(
    "cp AS (SELECT * FROM clean_orders WHERE event_type IN ('create', 'pay')),",
    """marked AS (
  SELECT *, max(event_time) OVER (ORDER BY order_event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_time
  FROM clean_orders
),
cp AS (
  SELECT order_event_id, order_id, event_type, event_time FROM marked
  WHERE event_type IN ('create', 'pay') AND (high_time IS NULL OR event_time >= high_time)
),""",
) + "SELECT create_event_id, order_id, outcome, create_time, pay_event_id, pay_time FROM outcomes"
