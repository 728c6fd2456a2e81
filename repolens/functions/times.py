"""Time expressions.

Timestamps are instants; weekday, hour and calendar labels are taken in the
session time zone, which the jobs pin to UTC (see ``repolens.session``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
INSTANT = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}.*(Z|[+-]\d{2}(:?\d{2})?)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """ISO-8601 text with a full date, a time and ``Z`` or an offset, as an
    instant. Null, empty or other text gives null instead of failing the query;
    a time alone would otherwise be taken as today's."""
    text = _col(c)
    return F.when(text.rlike(INSTANT), F.try_to_timestamp(text))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def cut_off(as_of="as_of", lookback_days="lookback_days") -> Column:
    """A run's lookback cut-off: ``as_of`` truncated to the second, minus
    ``lookback_days`` times 86,400 seconds (exact days, no calendar rules)."""
    return F.timestamp_seconds(
        F.unix_seconds(_col(as_of))
        - _col(lookback_days).cast("long") * F.lit(SECONDS_PER_DAY)
    )


def week_label(c) -> Column:
    """``YYYY-Www``: the calendar year and the number of Mondays from 1 January
    through the day, two digits. Days before the first Monday are ``W00``, so a
    week that spans New Year is split. This is not ISO week numbering.

    ``weekday`` is 0 for Monday, so ``(dayofyear + 6 - weekday) div 7`` counts
    the Mondays up to and including the day.
    """
    t = _col(c)
    mondays = F.floor((F.dayofyear(t) + F.lit(6) - F.weekday(t)) / F.lit(7))
    return F.format_string("%04d-W%02d", F.year(t), mondays)


def local_weekday(c, tz: str = "UTC") -> Column:
    """Weekday in zone ``tz`` (daylight saving included), 0 = Sunday."""
    return (F.dayofweek(F.from_utc_timestamp(_col(c), tz)) - F.lit(1)).cast("int")


def local_hour(c, tz: str = "UTC") -> Column:
    """Hour of the day, 0 to 23, in zone ``tz``."""
    return F.hour(F.from_utc_timestamp(_col(c), tz)).cast("int")


def epoch_day_label(c) -> Column:
    """``yyyy-MM-dd`` of the UTC calendar day holding epoch second ``c``.

    Computed from whole days since the epoch, so it does not depend on the
    session time zone."""
    days = F.floor(_col(c) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


# Lead-time buckets: label and exclusive upper bound in seconds, in range order.
# The last bucket has no upper bound. Negative lead times fall in the first.
LEAD_BUCKETS = (
    ("0-4h", 14_400),
    ("4-12h", 43_200),
    ("12-24h", 86_400),
    ("1-3d", 259_200),
    ("3-7d", 604_800),
    ("7d+", None),
)


def lead_bucket_order(lead_seconds) -> Column:
    """0-based position of the bucket that ``lead_seconds`` falls in."""
    s = _col(lead_seconds)
    expr = None
    for i, (_, upper) in enumerate(LEAD_BUCKETS):
        if upper is None:
            return expr.otherwise(F.lit(i))
        cond = s < F.lit(upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def lead_bucket_label(order) -> Column:
    """The bucket label for a position from ``lead_bucket_order``."""
    labels = F.array(*[F.lit(label) for label, _ in LEAD_BUCKETS])
    return F.get(labels, _col(order))
