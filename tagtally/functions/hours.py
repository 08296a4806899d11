"""Hour keys.

A post's hour is derived from its epoch milliseconds with integer arithmetic
on the UTC calendar, so the result never depends on the session time zone.

Two key formats exist:

* ``padded`` (the default): ``yyyyMMddHH``. String order is time order.
* ``unpadded``: year, month, day and hour as decimals joined with no padding,
  so 2025-03-04 07h becomes ``2025347``. Different hours can share such a key
  (1 Jan 11h, 11 Jan 1h and 1 Nov 1h of 2024 all give ``20241111``), so counts
  of those hours merge. It exists to read and migrate tables keyed that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
HOUR_KEY_PATTERN = "yyyyMMddHH"
KEY_FORMATS = ("padded", "unpadded")


def _utc_date_and_hour(millis: Column) -> tuple[Column, Column]:
    within_day = F.pmod(millis, F.lit(MS_PER_DAY))
    day_number = (millis - within_day).cast("bigint") / MS_PER_DAY
    date = F.date_from_unix_date(day_number.cast("int"))
    hour = (within_day / MS_PER_HOUR).cast("int")
    return date, hour


def hour_key(millis: Column, key_format: str = "padded") -> Column:
    """UTC hour key of an epoch-millisecond column."""
    date, hour = _utc_date_and_hour(millis)
    if key_format == "padded":
        return F.concat(
            F.lpad(F.year(date).cast("string"), 4, "0"),
            F.lpad(F.month(date).cast("string"), 2, "0"),
            F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
            F.lpad(hour.cast("string"), 2, "0"),
        )
    if key_format == "unpadded":
        return F.concat(
            F.year(date).cast("string"),
            F.month(date).cast("string"),
            F.dayofmonth(date).cast("string"),
            hour.cast("string"),
        )
    raise ValueError(f"key_format must be one of {KEY_FORMATS}, got {key_format!r}")


def day_key(millis: Column) -> Column:
    """UTC date of an epoch-millisecond column as ``yyyyMMdd``."""
    return F.substring(hour_key(millis), 1, 8)


def hour_number(key: Column) -> Column:
    """Hours since the epoch of a ``yyyyMMddHH`` key; null if it is no real hour.

    Used to order and offset hours on the calendar (the previous hour, the
    trailing day) without depending on the session time zone.
    """
    is_ten_digits = key.rlike(r"^[0-9]{10}\z")
    date = F.try_to_date(F.substring(key, 1, 8), "yyyyMMdd")
    hour = F.substring(key, 9, 2).try_cast("int")
    number = F.unix_date(date).cast("bigint") * 24 + hour
    return F.when(is_ten_digits & date.isNotNull() & (hour < 24), number)


def hour_key_from_number(number: Column) -> Column:
    """Inverse of :func:`hour_number`."""
    return hour_key(number.cast("bigint") * MS_PER_HOUR)


def is_valid_hour_key(key: Column) -> Column:
    """True for a ``yyyyMMddHH`` key naming a real UTC date and hour."""
    return F.coalesce(hour_number(key).isNotNull(), F.lit(False))


def unpadded_candidates(key: Column) -> Column:
    """Every ``yyyyMMddHH`` hour whose unpadded key equals ``key``.

    An unpadded key is a four-digit year followed by month, day and hour
    written without leading zeros, so one key can name up to several hours
    (``20241111``: 1 Jan 11h, 11 Jan 1h, 1 Nov 1h). The candidates are the
    splits of the rest into parts of one or two digits that name a real hour.
    """
    rest = F.substring(key, 5, 8)
    candidates = []
    for m in (1, 2):
        for d in (1, 2):
            for h in (1, 2):
                month = F.substring(rest, 1, m)
                day = F.substring(rest, 1 + m, d)
                hour = F.substring(rest, 1 + m + d, h)
                parts_ok = (F.length(rest) == m + d + h) & key.rlike(r"^[0-9]+\z")
                for part, width in ((month, m), (day, d), (hour, h)):
                    if width == 2:
                        parts_ok = parts_ok & ~part.startswith("0")
                padded = F.concat(
                    F.substring(key, 1, 4), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"), F.lpad(hour, 2, "0")
                )
                candidates.append(F.when(parts_ok & is_valid_hour_key(padded), padded))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*candidates))))
