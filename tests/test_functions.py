import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from specrail.functions import (
    add,
    convert_zone,
    divide,
    format_timestamp,
    hour_start,
    lpad_cut,
    ltrim_spaces,
    multiply,
    normalise_code,
    parse_wall_clock,
    plain_number,
    row_checksum,
    rtrim_spaces,
    substring,
    substring_to_end,
    subtract,
    to_utc,
    trim_spaces,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_plain_number_accepts_only_plain_decimals(spark):
    values = ["0", " 7.5 ", "7,5", "abc", "", None, "1e3", "NaN", "Infinity", "1.5d", "+3", "-2.25", ".5", "12."]
    got = [r[0] for r in one_col(spark, values).select(plain_number("v")).collect()]
    assert got == [0.0, 7.5, None, None, None, None, None, None, None, None, 3.0, -2.25, 0.5, 12.0]


def test_folds_are_left_to_right_and_null_safe(spark):
    df = spark.createDataFrame([(10, 4, 2), (10, 0, 2), (None, 1, 1), (7, 2, 0)], "a long, b int, c int")
    rows = df.select(
        add("a", "b", "c").alias("s"),
        subtract("a", "b", "c").alias("d"),
        multiply("a", "b", "c").alias("m"),
        divide("a", "b", "c").alias("q"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (16, 4, 80, 1.25),
        (12, 8, 0, None),
        (None, None, None, None),
        (9, 5, 0, None),
    ]


def test_overflow_gives_null(spark):
    df = spark.createDataFrame([(2**62, 2**62)], "a long, b long")
    assert df.select(add("a", "b"), multiply("a", "b")).first() == (None, None)


def test_parse_wall_clock_is_exact(spark):
    values = [
        "05-05-2024 12:00:00",
        " 05-05-2024 12:00:00 ",
        "31-02-2024 10:00:00",
        "29-02-2024 10:00:00",
        "5-5-2024 12:00:00",
        "24-09-2022 24:00:00",
        "N/A",
        "",
        None,
        "2024-07-04 09:05:00",
        "7/4/2024 9:05",
    ]
    got = [r[0] for r in one_col(spark, values).select(parse_wall_clock("v")).collect()]
    assert got == [
        dt.datetime(2024, 5, 5, 12),
        None,
        None,
        dt.datetime(2024, 2, 29, 10),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_zone_rules_do_not_depend_on_the_session(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = one_col(spark, ["25-09-2022 23:17:00", "10-03-2024 02:30:00", "03-11-2024 01:30:00", "15-01-2024 23:30:00"])
        t = parse_wall_clock("v")
        rows = df.select(
            t.alias("t"), to_utc(t, "America/New_York").alias("u"), convert_zone(t, "America/New_York", "Asia/Kolkata").alias("k")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r["t"] for r in rows][1] == dt.datetime(2024, 3, 10, 2, 30)
    assert [r["u"] for r in rows] == [
        dt.datetime(2022, 9, 26, 3, 17),
        dt.datetime(2024, 3, 10, 7, 30),  # skipped hour: read one hour later
        dt.datetime(2024, 11, 3, 5, 30),  # repeated hour: daylight time
        dt.datetime(2024, 1, 16, 4, 30),
    ]
    assert rows[0]["k"] == dt.datetime(2022, 9, 26, 8, 47)


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_format_timestamp_has_no_zone_shift(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2024-03-10 02:30:00.123456' AS t UNION ALL SELECT timestamp_ntz'2001-01-02 03:04:05' "
            "UNION ALL SELECT CAST(NULL AS timestamp_ntz)"
        )
        got = [r[0] for r in df.select(format_timestamp("t", "dd-MM-yyyy HH:mm:ss")).collect()]
        micro = [r[0] for r in df.select(format_timestamp("t", "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["10-03-2024 02:30:00", "02-01-2001 03:04:05", None]
    assert micro[:2] == ["2024-03-10 02:30:00.123456", "2001-01-02 03:04:05.000000"]


def test_hour_start(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:59:59' AS t")
    assert df.select(hour_start("t")).first()[0] == dt.datetime(2024, 3, 10, 2)


def test_string_functions(spark):
    df = one_col(spark, ["  ab\t", "Valve house north", "abc", None, "ü日本語xyz"])
    rows = df.select(
        lpad_cut("v", 10, "x").alias("p"),
        substring("v", 2, 5).alias("s"),
        substring_to_end("v", -5).alias("e"),
        trim_spaces("v").alias("t"),
        rtrim_spaces("v").alias("r"),
        ltrim_spaces("v").alias("l"),
    ).collect()
    assert rows[0]["p"] == "xxxxx  ab\t" and rows[0]["t"] == "ab\t" and rows[0]["r"] == "  ab\t" and rows[0]["l"] == "ab\t"
    assert rows[1]["p"] == "Valve hous" and rows[1]["s"] == "alve " and rows[1]["e"] == "north"
    assert rows[2]["e"] == "abc"
    assert rows[3]["e"] is None
    assert rows[4]["e"] == "本語xyz"


def test_normalise_code(spark):
    got = [r[0] for r in one_col(spark, [" nplant ", "APPR", None]).select(normalise_code("v")).collect()]
    assert got == ["NPLANT", "APPR", None]


def test_checksum_tells_nulls_and_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("", None), (None, None), ("a", None)], "x string, y string")
    sums = [r[0] for r in df.select(row_checksum("x", "y")).collect()]
    assert len(set(sums[:4])) == 4
    assert sums[0] == sums[4]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_wall_clock_micros_ignore_the_session_zone(spark, session_zone):
    from specrail.functions import wall_clock_micros

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2024-03-10 02:30:00' AS a, timestamp_ntz'2024-03-10 03:30:00.25' AS b, "
            "timestamp_ntz'1969-12-31 23:59:59' AS c"
        )
        r = df.select(wall_clock_micros("a"), wall_clock_micros("b"), wall_clock_micros("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r[1] - r[0] == 3_600_250_000
    assert r[0] == 1710037800000000 and r[2] == -1_000_000


def test_checksum_tells_repeated_autumn_hour_instants_apart(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 05:30 and 06:30 UTC both read 01:30 in New York on 2024-11-03
        df = spark.sql(
            "SELECT timestamp_micros(1730611800000000) AS t UNION ALL SELECT timestamp_micros(1730615400000000)"
        )
        sums = {r[0] for r in df.select(row_checksum("t", schema=df.schema)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(sums) == 2


def test_checksum_of_a_wide_row_is_short_enough_to_be_compiled(spark, capsys):
    df = spark.range(9).select(*[(F.col("id") + i).cast("string").alias(f"c{i}") for i in range(14)]).localCheckpoint()
    df.select(row_checksum(*df.columns, schema=df.schema)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # the JVM never compiles a method of more than 8000 bytes
    assert sizes and max(sizes) < 8000
