"""Ingestion: typed rows and quarantines, on crafted odd rows and against SQL on the tables."""

import re

import pytest

from oracle import assert_same_rows, tables_dir
from userpulse.plans import feeds

# Made-up feed lines covering the malformed and odd cases the parser must handle.
FEED_LINES = [
    "1,10,100,pv,1511658000",            # good
    "1,10,100,pv,1511658000,extra,more",  # extra fields are ignored
    " 2,11,100, pv,1511658001",           # padded id is fine; ' pv' is kept verbatim
    "3,12,100,PV,1511658002",             # upper-case behaviour is kept verbatim
    "4,13,100,pv,1511658003000",          # epoch in milliseconds: a far-future instant
    "﻿5,14,100,pv,1511658004",       # byte-order mark: bad integer
    "6,NaN,100,pv,1511658005",            # not a number
    "7,15,100,pv",                        # too few fields
    "",                                   # empty string: one field
    None,                                 # null value
    "8,16,99999999999,pv,1511658006",     # category out of the 32-bit range
    "9,17,100,pv​,1511658007",       # zero-width space kept in the behaviour
    "1,2,3,pv,",                          # empty fields at the end don't count
    "1,2,3,pv, ",                         # a blank one does
    "1,,,,,",                             # one field
    "1,2,3,pv,,x",                        # an empty time before another field
]


# Made-up access-log lines covering the malformed and odd cases.
LOG_LINES = [
    "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a",
    "10.0.0.2 u7 - 17/05/2015:10:05:12 +0000 GET /b?q=%E2%9C%93 agent 200 512",
    "10.0.0.3 - - 32/05/2015:10:05:04 +0000 GET /a",            # day 32
    "10.0.0.4 - - [17/05/2015:10:05:13 +0000] GET /a",          # bracketed time
    "10.0.0.5 -  - 17/05/2015:10:05:13 +0000 GET /a",           # double space shifts fields
    "",                                                         # empty line
    "10.0.0.6 - - 17/05/2015:10:05",                            # truncated
    "10.0.0.7 - - 17/05/2015:10:05:14 +0000 get /c",            # lower-case method kept
    "10.0.0.8 - - 17/05/2015:10:05:15 +0000 GET /d\r",          # trailing carriage return kept
    "10.0.0.9 - - 17/05/2015:10:05 +0000 GET /e",               # time without seconds
]


INGEST_QUERIES = [
    ("parse_behavior_feed", feeds.PARSE_BEHAVIOR_FEED_SQL),
    ("behavior_feed_rejects", feeds.BEHAVIOR_FEED_REJECTS_SQL),
    ("parse_access_log", feeds.PARSE_ACCESS_LOG_SQL),
    ("access_log_rejects", feeds.ACCESS_LOG_REJECTS_SQL),
    ("clean_login_events", feeds.CLEAN_LOGIN_EVENTS_SQL),
    ("login_event_rejects", feeds.LOGIN_EVENT_REJECTS_SQL),
    ("clean_order_events", feeds.CLEAN_ORDER_EVENTS_SQL),
    ("order_event_rejects", feeds.ORDER_EVENT_REJECTS_SQL),
    ("behavior_feed_publish", feeds.BEHAVIOR_FEED_PUBLISH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", INGEST_QUERIES, ids=[q[0] for q in INGEST_QUERIES])
def test_ingest_matches_sql(spark, scale, name, sql):
    folder = tables_dir(scale)
    job = feeds.behavior_feed_messages if name == "behavior_feed_publish" else getattr(feeds, name)
    assert_same_rows(job(spark, folder), sql, folder) > 0


def test_text_file_inputs(spark, tmp_path):
    (tmp_path / "behavior.csv").write_text("1,10,100,pv,1511658000\nbad line\n1,10,100,pv,1511658000\n")
    (tmp_path / "access.log").write_text(LOG_LINES[0] + "\n" + LOG_LINES[2] + "\n")
    rows = feeds.behavior_from_text(spark, str(tmp_path / "behavior.csv")).collect()
    assert [(r.user_id, r.item_id, r.behavior) for r in rows] == [(1, 10, "pv"), (1, 10, "pv")]
    requests = feeds.requests_from_text(spark, str(tmp_path / "access.log")).collect()
    assert [(r.ip, r.url) for r in requests] == [("10.0.0.1", "/a")]


def test_a_field_is_cut_out_of_its_message_once(spark):
    from userpulse.operators import ingest

    messages = spark.createDataFrame([(0, 0, "1,2,3,pv,1511658000")], "kafka_partition int, msg_offset long, value string")
    parsed = ingest.parse_behavior(messages, with_reason=False).where("event_time is not null and user_id is not null")
    assert parsed.count() == 1 and parsed.columns == [*messages.columns, *ingest.BEHAVIOR_COLUMNS]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    # The text up to the end of the last field, from which the time is read.
    assert len(re.findall(r"substring_index\(value#\d+, ,, 5\)", plan)) == 1
