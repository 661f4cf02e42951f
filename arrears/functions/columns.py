"""Column expressions used across the library.

All of them compile to built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from functools import lru_cache
from zoneinfo import available_timezones

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Payment status that counts as recovered money, compared exactly (case and spaces matter).
SUCCESS_STATUS = "SUCCESS"

# Rupees in one crore (10^7).
CRORE = 10_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_recovery(status: str | Column = "payment_status",
                      amount: str | Column = "amount") -> Column:
    """1 when the status is exactly SUCCESS and the amount is positive, else 0 (nulls give 0)."""
    cond = (_col(status) == F.lit(SUCCESS_STATUS)) & (_col(amount) > 0)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def completeness_score(cols: list[str | Column]) -> Column:
    """How many of ``cols`` are non-null."""
    terms = [_col(c).isNotNull().cast("int") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


@lru_cache(maxsize=1)
def iana_zone_names() -> tuple[str, ...]:
    """Names of the IANA time-zone database that both Python and Spark's JVM know.

    The list is bounded by the database itself (a few hundred names), so it is inlined into
    the plan as an ``IN`` set rather than joined.
    """
    jvm = SparkSession.builder.getOrCreate().sparkContext._jvm
    names = available_timezones() & set(jvm.java.time.ZoneId.getAvailableZoneIds())
    if len(names) < 100:
        raise RuntimeError("Python has no time-zone data; install the tzdata package")
    return tuple(sorted(names))


def known_zone(tz: str | Column) -> Column:
    """The zone name when it is an exact IANA name, else null.

    Spark resolves short ids such as ``IST`` through Java's alias table; strict handling
    treats those as unknown, so names are checked against the IANA list first.
    """
    if isinstance(tz, str):
        # One SQL expression instead of hundreds of separate literals; Catalyst turns the
        # IN list into a hash-set lookup either way.
        ref = "`" + tz.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {ref} IN ({_zone_sql_list()}) THEN {ref} END")
    return F.when(tz.isin(list(iana_zone_names())), tz)


@lru_cache(maxsize=1)
def _zone_sql_list() -> str:
    return ", ".join("'" + name.replace("'", "''") + "'" for name in iana_zone_names())


def to_utc_strict(ts: str | Column, tz: str | Column) -> Column:
    """Read ``ts`` (wall clock, ``timestamp_ntz``) in zone ``tz`` and express it in UTC.

    Null when either input is null, the zone is not an IANA name, or the wall time is skipped
    (spring-forward gap) or occurs twice (fall-back overlap) in that zone. Never raises.

    Gap: converting to UTC and back does not return the same wall time.
    Overlap: the conversion resolves an ambiguous time to the earlier offset; converting the
    same wall time one day later and stepping back a day gives the other offset, and that
    instant also maps back to the same wall time.
    """
    local = _col(ts)
    zone = known_zone(tz)
    utc = F.lit("UTC")
    u = F.convert_timezone(zone, utc, local)
    back = F.convert_timezone(utc, zone, u)
    day = F.expr("INTERVAL 1 DAY")
    u_next = F.convert_timezone(zone, utc, local + day) - day
    overlap = (u_next != u) & (F.convert_timezone(utc, zone, u_next) == local)
    return F.when(zone.isNull() | local.isNull(), F.lit(None).cast("timestamp_ntz")) \
        .when(back != local, F.lit(None).cast("timestamp_ntz")) \
        .when(overlap, F.lit(None).cast("timestamp_ntz")) \
        .otherwise(u)


# Accepted text layouts of a lenient date-time: 'YYYY-MM-DD HH:MM:SS' or with a 'T'.
LENIENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def lenient_timestamp(text: str | Column) -> Column:
    """Parse a date-time text leniently: the two layouts above, anything else null.

    Impossible dates or times (month 13, 30 February, hour 25) also give null.
    """
    t = _col(text)
    normalized = F.regexp_replace(t, "T", " ")
    return F.when(t.rlike(LENIENT_TS_PATTERN), normalized.try_cast("timestamp_ntz"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed hours from ``start`` to ``end`` as a double (null if either is null)."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (truncated toward zero), as int."""
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: str | Column, den: str | Column, scale: int | None = 2) -> Column:
    """100 * num / den, rounded half away from zero to ``scale`` decimals (None: unrounded)."""
    value = F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))
    return F.round(value, scale) if scale is not None else value


def crore(amount: str | Column) -> Column:
    """Rupees to crore, as a double."""
    return _col(amount).cast("double") / F.lit(float(CRORE))
