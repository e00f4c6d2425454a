"""Property tests: the column expressions agree with row-by-row Python versions on generated text."""

from __future__ import annotations

import rowwise
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.functions.ipv4 import ipv4_to_number
from clickpulse.functions.referer import SITE, classify_referer

_SEGMENT = st.sampled_from(["video", "code", "learn", "article", "quiz", "", "x", "007", "12a", "99999999999999999999999"])
_REFERER = st.builds(
    lambda pre, segs, tail, quote: (quote + pre + "/".join(segs) + tail + quote),
    st.sampled_from([SITE, "https://www.coursehub.example/", "http://o.example/?u=" + SITE, "", SITE + SITE]),
    st.lists(_SEGMENT, min_size=0, max_size=4),
    st.sampled_from(["", "/", "//", "?from=x", "/0"]),
    st.sampled_from(['"', ""]),
)
_OCTET = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["", "a", "0001", "01", " 1"]))
_ADDRESS = st.builds(lambda parts, sep: sep.join(parts), st.lists(_OCTET, min_size=2, max_size=5), st.sampled_from([".", ",", ".."]))

_SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_SETTINGS
@given(st.lists(_REFERER, min_size=1, max_size=40))
def test_referer_classification_matches_python(spark, referers):
    df = spark.createDataFrame([(r,) for r in referers], "referer string")
    content_type, content_id = classify_referer(F.col("referer"))
    for row in df.select("referer", content_type.alias("t"), content_id.alias("i")).collect():
        assert (row["t"], row["i"]) == rowwise.classify(row["referer"]), row["referer"]


@_SETTINGS
@given(st.lists(_ADDRESS, min_size=1, max_size=40))
def test_address_numbers_match_python(spark, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "ip string")
    for row in df.select("ip", ipv4_to_number(F.col("ip")).alias("n")).collect():
        assert row["n"] == rowwise.ip_number(row["ip"]), row["ip"]


_BOUND = st.integers(0, 2**32 - 1)


@_SETTINGS
@given(st.lists(st.tuples(_BOUND, _BOUND).map(sorted), min_size=1, max_size=30))
def test_cidr_blocks_tile_each_range(spark, bounds):
    from clickpulse.operators.geo import cidr_blocks

    ranges = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(bounds)], "id int, lo long, hi long")
    blocks = {}
    for row in cidr_blocks(ranges, "id").collect():
        blocks.setdefault(row["id"], []).append((row["prefix"] << (32 - row["len"]), 1 << (32 - row["len"])))
    for i, (lo, hi) in enumerate(bounds):
        pieces = sorted(blocks[i])
        assert all(start % size == 0 for start, size in pieces)
        # Consecutive, non-overlapping, exactly covering [lo, hi].
        assert pieces[0][0] == lo
        for (s1, n1), (s2, _) in zip(pieces, pieces[1:]):
            assert s1 + n1 == s2
        assert pieces[-1][0] + pieces[-1][1] - 1 == hi
        assert len(pieces) <= 66


_TIME_TEXT = st.builds(
    lambda d, mon, y, h, mi, s, sign, off, close: f"[{d}/{mon}/{y}:{h}:{mi}:{s} {sign}{off}{close}",
    st.sampled_from(["01", "15", "29", "30", "31", "00", "1", "x1"]),
    st.sampled_from(["Jan", "Feb", "Mar", "Apr", "Dec", "mar", "MAR", "Foo", "Sept"]),
    st.sampled_from(["2024", "2026", "2025", "0000", "999"]),
    st.sampled_from(["00", "09", "23", "24", "7"]),
    st.sampled_from(["00", "30", "59", "60"]),
    st.sampled_from(["00", "45", "59", "60"]),
    st.sampled_from(["+", "-", ""]),
    st.sampled_from(["0800", "0000", "08", "08:00"]),
    st.sampled_from(["]", "", "]]"]),
)


@_SETTINGS
@given(st.lists(_TIME_TEXT, min_size=1, max_size=40))
def test_log_time_matches_python(spark, texts):
    from clickpulse.operators.access_log import log_time

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    day, clock = log_time(F.col("t"))
    for row in df.select("t", day.alias("day"), clock.alias("clock")).collect():
        expected = rowwise.log_time(row["t"])
        got = None if row["day"] is None else (row["day"], row["clock"])
        assert got == expected, row["t"]
