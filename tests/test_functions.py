"""Tests for business rules, checked against Python's datetime and hand-written cases."""

import random
import re
from datetime import datetime

import pytest

from tests.shops import BAD_DATES
from tests.support import collect_tuples, settings
from tillstar.functions.times import (
    hour_start,
    minute_key,
    parse_minute,
    weekday_name,
    full_days_between,
)
from tillstar.sources.frames import create_small_df

DATE_FORMATS = {
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
}


def minute_of(text):
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, date_format).replace(second=0)
            except ValueError:
                return None
    return None


def fuzz_date_strings(count):
    rng = random.Random(8)
    for _ in range(count):
        year = rng.choice([0, 1, 999, 1582, 1900, 2000, 2023, 2024, 9999])
        month, day, hour, minute, second = (
            rng.randrange(limit) for limit in (14, 33, 25, 61, 61)
        )
        yield f"{month}/{day:0{rng.choice([1, 2, 2, 3])}}/{year:04} {hour}:{minute:02}"
        yield f"{year:04}-{month:02}-{day:02} {hour:02}:{minute:02}:{second:02}"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_parse_minute_is_strict_in_any_session_time_zone(spark, zone):
    dst_gap_string = "3/12/2023 2:30"
    date_strings = [
        *BAD_DATES,
        *fuzz_date_strings(1500),
        "2/29/1900 0:00",
        "2/29/2000 0:00",
        dst_gap_string,
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed_df = create_small_df(spark, zip(date_strings), "text string").selectExpr(
            f"{parse_minute('text')} AS moment"
        )
        actual = collect_tuples(
            parsed_df.selectExpr(
                "moment",
                minute_key("moment"),
                weekday_name("moment"),
                hour_start("moment"),
            )
        )
    assert actual == [
        (
            (ts, f"{ts.year:04}{ts:%m%d%H%M}", f"{ts:%A}", ts.replace(minute=0))
            if ts
            else (None,) * 4
        )
        for ts in map(minute_of, date_strings)
    ]


def test_full_days_between_counts_complete_24_hour_periods(spark):
    start = datetime(2023, 1, 1, 23, 59)
    ends = [
        datetime(2023, 1, 2, 0, 1),
        datetime(2023, 1, 2, 23, 58),
        datetime(2023, 1, 2, 23, 59),
    ]
    intervals_df = create_small_df(
        spark, [(start, end) for end in ends], "start timestamp_ntz, stop timestamp_ntz"
    )
    assert collect_tuples(
        intervals_df.selectExpr(full_days_between("start", "stop"))
    ) == [(0,), (0,), (1,)]
