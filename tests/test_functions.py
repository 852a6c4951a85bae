"""Field parsers against plain-Python statements of the same rules, on crafted odd inputs."""

import itertools
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from userpulse.functions import parsing

LOW = "".join(chr(i) for i in range(0x21))


def python_integer(s, lo, hi):
    if s is None:
        return None
    body = s.strip(LOW)
    if not re.fullmatch(r"[+-]?[0-9]+", body):
        return None
    value = int(body)
    return value if lo <= value <= hi else None


def python_log_time(s):
    if s is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    d, mo, rest = s.split("/")
    y, h, mi, sec = rest.split(":")
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec), tzinfo=timezone.utc)
    except ValueError:
        return None


def _integer_cases():
    bodies = [
        "0", "12", "+5", "-7", "007", "-0", "", "+", "-", "--1", "+-1", "1 2", "1.0", "1.", ".5", "1e3",
        "0x10", "NaN", "١٢", "１２", "9223372036854775807", "9223372036854775808",
        "-9223372036854775808", "-9223372036854775809", "2147483647", "2147483648", "-2147483648",
        "-2147483649", "12a", "a12",
    ]
    pads = ["", " ", "\t", "\n", "\r\n", "\x00", "\x1f", "\x7f", " ", "​", "﻿", "\u0085", " ", "　"]
    cases = [None]
    for body, left, right in itertools.product(bodies, pads, pads):
        if left == right or "" in (left, right):
            cases.append(left + body + right)
    return cases


def test_strict_integer_matches_rule(spark):
    cases = _integer_cases()
    df = spark.createDataFrame([(s,) for s in cases], "s string")
    rows = df.select(
        "s",
        parsing.strict_integer(F.col("s")).alias("l"),
        parsing.strict_integer(F.col("s"), "int").alias("i"),
    ).collect()
    assert len(rows) == len(cases)
    for r in rows:
        assert r.l == python_integer(r.s, -(2**63), 2**63 - 1), repr(r.s)
        assert r.i == python_integer(r.s, -(2**31), 2**31 - 1), repr(r.s)


def test_strict_log_time_matches_rule(spark):
    days = ["01", "1", "28", "29", "30", "31", "32", "00"]
    months = ["01", "02", "04", "12", "13", "00"]
    years = ["2023", "2024", "1900", "2000", "1970", "023", "20230"]
    clocks = ["00:00:00", "23:59:59", "24:00:00", "12:60:00", "12:00:60", "1:00:00", "12:00"]
    cases = [f"{d}/{m}/{y}:{c}" for d, m, y, c in itertools.product(days, months, years, clocks)]
    cases += [None, "", "[06/03/2023:00:00:05", "06/03/2023:00:00:05]", "06/03/2023 00:00:05", "06-03-2023:00:00:05",
              "06/03/2023:00:00:05\r", " 06/03/2023:00:00:05", "٠٦/03/2023:00:00:05"]
    df = spark.createDataFrame([(s,) for s in cases], "s string")
    rows = df.select("s", F.unix_micros(parsing.strict_log_time(F.col("s"))).alias("us")).collect()
    for r in rows:
        expected = python_log_time(r.s)
        expected_us = None if expected is None else int(expected.timestamp()) * 1_000_000
        assert r.us == expected_us, repr(r.s)


def test_split_keeps_empty_and_trailing_fields(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), ("a.b",)], "s string")
    rows = df.select(parsing.split_fields(F.col("s"), ",").alias("c"), parsing.split_fields(F.col("s"), ".").alias("d")).collect()
    assert [r.c for r in rows] == [["a", "", "b", ""], [""], ["a.b"]]
    assert rows[2].d == ["a", "b"]


def test_epoch_far_future_and_out_of_range(spark):
    df = spark.createDataFrame([(1678060840,), (1678060840000,), (9223372036855,), (-5,)], "s bigint")
    rows = df.select(F.unix_micros(parsing.epoch_seconds_to_timestamp(F.col("s"))).alias("us")).collect()
    assert [r.us for r in rows] == [1678060840000000, 1678060840000000000, None, -5000000]


def test_nth_field_matches_a_plain_split(spark):
    texts = [None, "", ",", "a", "a,b", "a,,b,", ",a,", "é,ü,字,😀,x", "1,2,3,pv,1511658000,extra"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    cols = [parsing.field_count(F.col("s"), ",").alias("n")] + [parsing.nth_field(F.col("s"), ",", i).alias(f"f{i}") for i in range(7)]
    for text, row in zip(texts, df.select("s", *cols).collect()):
        parts = None if text is None else text.split(",")
        assert row.n == (None if parts is None else len(parts)), repr(text)
        for i in range(7):
            expected = parts[i] if parts is not None and i < len(parts) else None
            assert row[f"f{i}"] == expected, (repr(text), i)


def test_has_field_matches_a_plain_split(spark):
    texts = [None, "", ",", "a", "a,b", "a,,b,", ",a,", "é,ü,字,😀,x"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", *[parsing.has_field(F.col("s"), ",", i).alias(f"h{i}") for i in range(6)]).collect()
    for text, row in zip(texts, rows):
        parts = [] if text is None else text.split(",")
        assert [bool(row[f"h{i}"]) for i in range(6)] == [i < len(parts) for i in range(6)], repr(text)
