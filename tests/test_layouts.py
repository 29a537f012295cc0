"""File layouts, time layouts, frequent keys and interval counts on rows made up for the tests."""

import datetime as dt
import os
import random
import re
from collections import Counter

import pytest

from specrail.operators.intervals import count_events_within
from specrail.operators.profile import frequent_keys, time_layout_shares
from specrail.sinks.clustered import read_with_file_number, write_clustered
from specrail.workorders import status_feed


def touched(rows, column):
    """The share of files that a value of the column lies in, by each file's lowest and highest value, on average."""
    ends = {}
    for value, file in rows:
        low, high = ends.get(file, (value, value))
        ends[file] = min(low, value), max(high, value)
    values = {v for v, _ in rows}
    return sum(sum(low <= v <= high for low, high in ends.values()) for v in values) / len(values) / len(ends)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_clustered_files(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    rows = status_feed.clustered_files(spark, root).collect()
    feed = status_feed.feed(spark, root).select("wostatusid", "wonum", "loaded_at").collect()
    assert Counter((r.wostatusid, r.wonum, r.loaded_at) for r in rows) == Counter(tuple(r) for r in feed)
    sizes = Counter(r.file for r in rows)
    assert 32 <= len(sizes) <= 64 and max(sizes.values()) <= len(rows) / 16 and set(sizes) == set(range(1, len(sizes) + 1))
    for column in ("wonum", "loaded_at"):
        assert touched([(r[column], r.file) for r in rows], column) <= 1 / 3


def test_clustered_files_of_odd_tables(spark, tmp_path):
    frame = spark.createDataFrame([("a", None, 1), (None, 5, 2), (None, None, 3), ("a", 5, 1)], "k string, n long, _x int")
    for name, rows in {"few": frame, "none": frame.limit(0)}.items():
        write_clustered(rows, str(tmp_path / name), "k", "n")
        assert Counter(spark.read.schema(frame.schema).parquet(str(tmp_path / name)).collect()) == Counter(rows.collect())
    assert {r.file for r in read_with_file_number(spark, str(tmp_path / "few")).collect()} >= {1}


def plain_layouts(text):
    found = re.fullmatch(r"([0-9]+)([-/.])([0-9]+)\2([0-9]+)([ T])([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?", text)
    for order in ("d M yyyy", "M d yyyy", "yyyy M d") if found else ():
        parts = dict(zip(order.split(), found.group(1, 3, 4)))
        if len(parts["yyyy"]) != 4 or max(len(parts["d"]), len(parts["M"])) > 2:
            continue
        try:
            dt.datetime(*(int(parts[k]) for k in ("yyyy", "M", "d")), int(found[6]), int(found[7]), int((found[8] or ":0")[1:]))
        except ValueError:
            continue
        yield found[2].join(order.split()) + found[5] + "H:mm" + (":ss" if found[8] else "")


def test_time_layouts(spark):
    texts = [
        "01-02-2024 10:00:00", "13-02-2024 1:00", "2-13-2024T23:59:59", "2024-2-9T0:00", "29-02-2023 10:00", "29.2.2024 10:00", "1/1/0001 9:09",
        "1/1/0000 9:09", "1/1-2024 10:00", " 1/1/2024 10:00", "1/1/2024 24:00", "1/1/2024 10:60", "1/1/24 10:00", "1/1/2024 10:00:00\n", "", "x", None,
        "١/1/2024 10:00", "2024/12/31 10:00", "001/1/2024 10:00", "31/12/2024  10:00",
    ]
    frame = spark.createDataFrame([(t, None, 1) for t in texts * 2], "Sent string, empty string, n int")
    found = {(r.table_name, r.column_name, r.layout): (r.rows, r.share) for r in time_layout_shares(frame, "Mail").collect()}
    plain = Counter(layout for t in texts * 2 if t for layout in plain_layouts(t))
    assert found == {("mail", "sent", k): (n, n / (2 * len(texts) - 2)) for k, n in plain.items()} and len(plain) > 8


def test_frequent_keys(spark):
    draw = random.Random(4)
    keys = [("hot", 1)] * 300 + [("limit", 1)] * 100 + [("just", 2)] * 101 + [(None, 3)] * 500
    keys += [(str(draw.random()), 1) for _ in range(10_000 - len(keys))]
    frame = spark.createDataFrame(keys, "k string, part int").repartition(7)
    assert {(r.k, r.part, r.rows, r.share) for r in frequent_keys(frame, ["k", "part"]).collect()} == {("hot", 1, 300, 0.03), ("just", 2, 101, 0.0101)}
    assert frequent_keys(frame.limit(0), ["k"]).count() == 0


def test_counts_within_intervals(spark):
    draw = random.Random(6)
    events = [(draw.choice(["a", "b", None]), draw.randint(-200_000, 200_000) // 50 * 50) for _ in range(600)]
    spans = [(i, draw.choice(["a", "b", "c", None]), s := draw.randint(-250_000, 250_000) // 50 * 50, s + draw.randint(-5, 4000) * 50) for i in range(200)]
    spans += [(900, "a", None, 5), (901, "a", 5, None), (902, "a", 0, 0)]
    found = count_events_within(
        spark.createDataFrame(spans, "id int, k string, s long, e long"), spark.createDataFrame(events, "k string, t long"), ["k"], "s", "e", "t", "n"
    )
    for row in found.collect():
        if row.s is None or row.e is None or (row.k is None and row.e > row.s):
            assert row.n is None
        else:
            assert row.n == sum(k == row.k and row.s <= t < row.e for k, t in events)
    assert found.count() == len(spans)
