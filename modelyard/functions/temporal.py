"""Time features derived from epoch seconds, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.columns import floor_divide

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Inclusive hour range of each time-of-day bucket; all other hours are night.
TIME_OF_DAY_HOURS = {
    "morning": (7, 11),
    "lunch": (12, 13),
    "afternoon": (14, 17),
    "evening": (18, 22),
}


def hour_of_day(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """Return the local hour (0 to 23) in time zone ``zone``."""
    if zone == "UTC":
        return floor_divide(
            F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)), SECONDS_PER_HOUR
        ).cast("int")
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.hour(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp))


def time_of_day(hour: Column) -> Column:
    """Map an hour to the name of its time-of-day bucket."""
    daytime_cases = [
        F.when(hour.between(start, end), name)
        for name, (start, end) in TIME_OF_DAY_HOURS.items()
    ]
    return F.coalesce(*daytime_cases, F.when(hour.isNotNull(), "night"))


def day_start(epoch_seconds: Column) -> Column:
    """Truncate epoch seconds to the start of the UTC day."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))
