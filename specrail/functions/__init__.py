"""Column expressions shared by the operators: numbers, text, times, checksums."""

from specrail.functions.numbers import (
    PLAIN_DECIMAL,
    add,
    as_number,
    divide,
    is_plain_decimal,
    multiply,
    plain_number,
    subtract,
)
from specrail.functions.text import (
    lpad_cut,
    ltrim_spaces,
    normalise_code,
    rtrim_spaces,
    substring,
    substring_to_end,
    trim_spaces,
)
from specrail.functions.times import (
    WALL_CLOCK_FORMAT,
    convert_zone,
    format_timestamp,
    hour_start,
    parse_wall_clock,
    to_utc,
    wall_clock_micros,
    wall_clock_to_utc,
)
from specrail.functions.checksum import row_checksum

__all__ = [
    "PLAIN_DECIMAL",
    "WALL_CLOCK_FORMAT",
    "add",
    "as_number",
    "convert_zone",
    "divide",
    "format_timestamp",
    "hour_start",
    "is_plain_decimal",
    "lpad_cut",
    "ltrim_spaces",
    "multiply",
    "normalise_code",
    "parse_wall_clock",
    "plain_number",
    "row_checksum",
    "rtrim_spaces",
    "substring",
    "substring_to_end",
    "subtract",
    "to_utc",
    "trim_spaces",
    "wall_clock_micros",
    "wall_clock_to_utc",
]
