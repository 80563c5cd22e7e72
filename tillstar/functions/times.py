"""SQL expressions for invoice timestamps.

The shop's timestamps have no time zone. Spark's parsing, formatting and truncation functions use the
session time zone and would shift timestamps in a daylight-saving gap, so this module avoids them.
"""

from tillstar.functions.literals import quoted_list

# The two supported formats: M/d/yyyy H:mm and yyyy-MM-dd HH:mm:ss. Year 0000 is rejected.
SLASH_TIMESTAMP_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)"
ISO_TIMESTAMP_PATTERN = r"(?!0000)(\d{4})-(\d\d)-(\d\d) (\d\d:\d\d):[0-5]\d"

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_minute(text: str) -> str:
    """Return SQL that parses `text` to minute precision, or null for an invalid timestamp or unsupported format.

    A single regex replacement rewrites both formats in ISO order and reduces any other input to separators.
    """
    pattern = rf"\A(?:{SLASH_TIMESTAMP_PATTERN}|{ISO_TIMESTAMP_PATTERN})\z|(?s).+"
    return f"try_cast(regexp_replace({text}, r'{pattern}', '$3$5-$1$6-$2$7 $4$8') AS timestamp_ntz)"


def minute_key(timestamp: str) -> str:
    """Return SQL for a timestamp's date dimension key (yyyyMMddHHmm)."""
    day_key = (
        f"year({timestamp}) * 10000L + month({timestamp}) * 100 + day({timestamp})"
    )
    return f"lpad(string(({day_key}) * 10000 + hour({timestamp}) * 100 + minute({timestamp})), 12, '0')"


def parse_minute_key(key: str) -> str:
    """Return SQL that parses a date dimension key, or null if it is not a valid 12-digit timestamp."""
    iso_text = rf"regexp_replace({key}, r'(....)(..)(..)(..)(..)', '$1-$2-$3 $4:$5:00')"
    return rf"if({key} RLIKE r'\A\d{{12}}\z', {parse_minute(iso_text)}, NULL)"


def month_label(timestamp: str) -> str:
    """Return SQL that formats a timestamp as yyyy-MM."""
    return f"substr(string(date({timestamp})), 1, 7)"


def weekday_name(timestamp: str) -> str:
    """Return SQL for the full English name of a timestamp's weekday."""
    return f"elt(weekday({timestamp}) + 1, {quoted_list(WEEKDAYS)})"


def period_start(timestamp: str, period: str) -> str:
    """Return SQL for the first day of the calendar 'year', 'quarter', 'month' or 'week'. Weeks start on Monday."""
    return f"trunc(date({timestamp}), '{period}')"


def hour_start(timestamp: str) -> str:
    """Return SQL that truncates a minute-precision timestamp to the hour."""
    return f"({timestamp} - make_dt_interval(0, 0, minute({timestamp})))"


def full_days_between(start: str, end: str) -> str:
    """Return SQL that counts full 24-hour periods between timestamps. `datediff` counts date boundaries instead."""
    return f"extract(DAY FROM ({end}) - ({start}))"
