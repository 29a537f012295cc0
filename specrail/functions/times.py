"""Wall-clock timestamps: parsing text, moving between zones, rendering text.

Values are kept as ``TIMESTAMP_NTZ`` (a wall-clock reading with no zone) and
every conversion names its zones explicitly, so results never depend on the
session time zone. Zone shifts follow the usual rules for local times: a time in
the skipped spring hour is read one hour later, and a time in the repeated
autumn hour is read with the earlier (daylight) offset.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The house text layout of times in feeds: day-month-year, 24-hour clock.
WALL_CLOCK_FORMAT = "dd-MM-yyyy HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c: str | Column, fmt: str = WALL_CLOCK_FORMAT) -> Column:
    """Text read with ``fmt`` as a wall-clock ``TIMESTAMP_NTZ``.

    Text that does not match the pattern exactly (padding, other layouts) or
    names no real date gives null. The ``try_`` parse guards the exact parse so
    bad text never raises under ANSI mode.
    """
    text = _col(c)
    pattern = F.lit(fmt)
    return F.when(F.try_to_timestamp(text, pattern).isNotNull(), F.to_timestamp_ntz(text, pattern))


def convert_zone(c: str | Column, source_zone: str, target_zone: str) -> Column:
    """Wall clock in ``source_zone`` given as the wall clock of the same instant in ``target_zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), _col(c))


def to_utc(c: str | Column, source_zone: str) -> Column:
    """Wall clock in ``source_zone`` given as UTC wall clock."""
    return convert_zone(c, source_zone, "UTC")


def wall_clock_to_utc(c: str | Column, source_zone: str, fmt: str = WALL_CLOCK_FORMAT) -> Column:
    """Parse text with ``fmt`` in ``source_zone`` and give the UTC wall clock."""
    return to_utc(parse_wall_clock(c, fmt), source_zone)


def wall_clock_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp, computed from its fields.

    Differences of these numbers are wall-clock differences; no session time
    zone is involved (unlike casting ``TIMESTAMP_NTZ`` to ``TIMESTAMP``).
    """
    col = _col(c)
    days = F.unix_date(col.cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), col)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(col).cast("long") * F.lit(3_600_000_000)
        + F.minute(col).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def seconds_of(c: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock timestamp."""
    return F.floor(wall_clock_micros(c) / F.lit(1_000_000)).cast("long")


def hour_start(c: str | Column) -> Column:
    """The start of the hour holding a wall-clock timestamp, as ``TIMESTAMP_NTZ``."""
    col = _col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


_TOKEN = re.compile(r"yyyy|MM|dd|HH|mm|ss|SSSSSS|SSS|'[^']*'|[A-Za-z]+|[^A-Za-z']+")
_FIELDS = {
    "yyyy": (F.year, 4),
    "MM": (F.month, 2),
    "dd": (F.dayofmonth, 2),
    "HH": (F.hour, 2),
    "mm": (F.minute, 2),
    "ss": (F.second, 2),
}


def format_timestamp(c: str | Column, fmt: str) -> Column:
    """Render a wall-clock timestamp as text with a datetime pattern, without any zone shift.

    The fields year, month, day, hour, minute, second and fraction are taken
    from the value itself. Patterns with other letters fall back to
    ``date_format``, which renders in the session time zone.
    """
    col = _col(c)
    parts: list[Column] = []
    for token in _TOKEN.findall(fmt):
        if token in _FIELDS:
            fn, width = _FIELDS[token]
            parts.append(F.lpad(fn(col).cast("string"), width, "0"))
        elif token in ("SSS", "SSSSSS"):
            micros = F.pmod(wall_clock_micros(col), F.lit(1_000_000))
            if token == "SSS":
                micros = F.floor(micros / 1000)
            parts.append(F.lpad(micros.cast("string"), len(token), "0"))
        elif token.startswith("'"):
            parts.append(F.lit(token.strip("'")))
        elif token[0].isalpha():
            return F.date_format(col, fmt)
        else:
            parts.append(F.lit(token))
    return F.when(col.isNotNull(), F.concat(*parts))
