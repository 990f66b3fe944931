"""Times written as text, read as numbers. Every day has 24 hours, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_A_DAY = 1440


def calendar_date(text: str) -> Column:
    """The date written ``yyyy-MM-dd``, or NULL."""
    return F.when(F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(text).try_cast("date"))


def seconds(time: str) -> Column:
    """Seconds since 1970 of a calendar time written ``yyyy-MM-dd HH:mm:ss``, or NULL."""
    day = F.unix_date(F.substring(time, 1, 10).try_cast("date")).cast("bigint")
    hour, minute, second = (F.substring(time, at, 2).try_cast("bigint") for at in (12, 15, 18))
    written = F.col(time).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(written, day * 86400 + hour * 3600 + minute * 60 + second)


def written_minute(minute: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of a number of minutes since 1970."""
    day = F.date_from_unix_date(F.floor(minute / MINUTES_A_DAY).cast("int")).cast("string")
    of_day = F.pmod(minute, F.lit(MINUTES_A_DAY))
    return F.concat(day, F.lit(" "), F.lpad(F.floor(of_day / 60).cast("string"), 2, "0"), F.lit(":"), F.lpad((of_day % 60).cast("string"), 2, "0"))
