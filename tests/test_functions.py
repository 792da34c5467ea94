"""Edge case tests for column functions."""

import hashlib
import math
import operator
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from martwright import functions as M
from martwright.functions.dates import DATE_PARTS
from martwright.functions.text import slugify_name
from tests.support import assert_rows, at

NULL_STRING_SQL = "CAST(NULL AS STRING)"

# 02:30 on this date doesn't exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = "2024-03-10 02:30:45.678912"


@pytest.fixture
def value(spark):
    return lambda column: spark.sql("VALUES (0)").select(column).first()[0]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_text_functions_use_code_points_and_literal_delimiters(value):
    text = F.lit("🥪.é|b.")
    assert value(M.length(text)) == 6
    assert value(M.position(text, "é")) == 3
    assert value(M.position(text, "x")) == 0
    assert value(M.replace(text, ".", "")) == "🥪é|b"
    assert [value(M.right(text, count)) for count in (0, 2, 9)] == ["", "b.", "🥪.é|b."]
    assert [value(M.split_part(text, F.lit("|"), n)) for n in (1, 2, 3)] == [
        "🥪.é",
        "b.",
        "",
    ]


def test_concat_and_hash_propagate_nulls(value):
    assert value(M.concat(F.lit("a"), F.lit(1))) == "a1"
    assert value(M.concat(F.lit("a"), F.expr(NULL_STRING_SQL))) is None
    assert value(M.md5_hash(F.lit(-12))) == md5("-12")
    assert value(M.md5_hash(F.expr(NULL_STRING_SQL))) is None


def test_surrogate_key_preserves_separators_for_null_fields(value):
    assert value(
        M.surrogate_key(F.expr(NULL_STRING_SQL), F.lit(7), F.expr(NULL_STRING_SQL))
    ) == md5("-7-")


@pytest.mark.parametrize(
    "text, slug",
    [("Port - Ulv ", "port_ulv_"), ("İz_é!", "iz_"), ("a & b", "a__b"), ("?", "")],
)
def test_slugify_matches_slugify_name(value, text, slug):
    assert value(M.slugify(F.lit(text))) == slugify_name(text) == slug


@pytest.mark.parametrize(
    "text, type_name, expected",
    [
        (" +7 ", "int", 7),
        ("\t7", "int", None),
        ("1.5", "int", None),
        ("2147483648", "int", None),
        ("2147483648", "bigint", 2**31),
        ("-0.1234565", "numeric", Decimal("-0.123457")),
        ("1e3", "float", None),
        ("2024-03-10T02:30:00", "timestamp", at("2024-03-10 02:30")),
        ("2023-02-29", "timestamp", None),
    ],
)
def test_parse_text(value, text, type_name, expected):
    assert value(M.parse_text(F.lit(text), type_name)) == expected


def test_safe_cast_and_bool_to_text(value):
    assert value(M.safe_cast(F.lit("0.1"), "float")) == 0.1
    assert value(M.safe_cast(F.lit("soon"), "date")) is None
    assert [value(M.bool_to_text(F.lit(b))) for b in (True, False, None)] == [
        "true",
        "false",
        None,
    ]


@pytest.mark.parametrize(
    "part, count, start, expected",
    [
        ("month", 1, "2024-01-31 08:15", "2024-02-29 08:15"),
        ("Quarter", -1, "2024-05-31", "2024-02-29"),
        ("year", 1, "2024-02-29 23:00", "2025-02-28 23:00"),
        ("day", 1, "2024-03-09 02:30", "2024-03-10 02:30"),
        ("hour", 1, "2024-03-10 01:30", "2024-03-10 02:30"),
    ],
)
def test_dateadd(value, part, count, start, expected):
    assert value(M.dateadd(part, count, M.timestamp_literal(start))) == at(expected)


@pytest.mark.parametrize("part", DATE_PARTS)
@pytest.mark.parametrize("sunday_new_year", ["1967-01-01", "2023-01-01"])
def test_datediff_counts_boundary_crossings(value, part, sunday_new_year):
    boundary = at(sunday_new_year)
    start, end = map(
        M.timestamp_literal, (boundary - timedelta(microseconds=1), boundary)
    )
    diffs = F.array(M.datediff(start, end, part), M.datediff(end, start, part))
    assert value(diffs) == [1, -1]


def test_datediff_handles_week_start_and_dst_gap(value):
    sunday = M.timestamp_literal(DST_GAP_TIMESTAMP)
    monday = F.lit(date(2024, 3, 11))
    assert value(M.datediff(sunday, monday, "week")) == 0
    assert value(M.datediff(sunday, monday, "week", week_start="monday")) == 1
    assert value(M.datediff(sunday, monday, "hour")) == 22


@pytest.mark.parametrize(
    "part, start, last",
    [
        ("millisecond", "2024-03-10 02:30:45.678", None),
        ("hour", "2024-03-10 02:00", None),
        ("day", "2024-03-10", date(2024, 3, 10)),
        ("week", "2024-03-04", date(2024, 3, 10)),
        ("month", "2024-03-01", date(2024, 3, 31)),
        ("quarter", "2024-01-01", date(2024, 3, 31)),
        ("year", "2024-01-01", date(2024, 12, 31)),
    ],
)
def test_date_trunc_and_last_day(value, part, start, last):
    timestamp = M.timestamp_literal(DST_GAP_TIMESTAMP)
    assert value(M.date_trunc(part, timestamp)) == at(start)
    assert last is None or value(M.last_day(timestamp, part)) == last


def test_current_timestamp_in_session_time_zone_and_utc(value):
    local, utc = value(F.array(M.current_timestamp(), M.current_timestamp_in_utc()))
    utc = utc.replace(tzinfo=UTC)
    assert abs(datetime.now(UTC) - utc) < timedelta(minutes=1)
    assert local == utc.astimezone(ZoneInfo("America/New_York")).replace(tzinfo=None)


def test_safe_add_treats_null_as_zero(table):
    df = table("a int, b int", (1, 2), (None, 2), (None, None))
    assert_rows(df.select(M.safe_add("a", "b")), (3,), (2,), (0,))


def test_width_bucket_lower_bound_is_inclusive(value):
    buckets = [
        value(M.width_bucket(F.lit(x), 10, 50, 4)) for x in (9.99, 10, 19.99, 20, 50)
    ]
    assert buckets == [0, 1, 1, 2, 5]


def test_width_bucket_is_exact_at_decimal_boundaries(spark):
    edges_df = spark.range(-1, 102).withColumn("edge", F.expr("id * 0.01"))
    ascending = M.width_bucket("edge", 0, 1, 100)
    descending = M.width_bucket("edge", 1.0, 0.0, 100)
    assert edges_df.select(
        ascending, descending, M.width_bucket("edge", 0, 0, 9)
    ).collect() == [
        (min(cents + 1, 101), min(101 - cents, 101), None) for cents in range(-1, 102)
    ]


def test_haversine_distance(value):
    def compute_distance(*coords, unit="mi"):
        return value(M.haversine_distance(*map(F.lit, coords), unit=unit))

    assert compute_distance(12.5, 7, 12.5, 7) == 0
    assert compute_distance(0, 0, 90, 0, unit="km") == pytest.approx(
        3961 * math.pi / 2 * 1.60934
    )
    assert compute_distance(12, 0, -12, 180) == pytest.approx(3961 * math.pi)
    assert compute_distance(100, 0, 80, 180) == pytest.approx(0, abs=0.001)
    assert [compute_distance(0, 0, 0, lon) for lon in (None, math.nan, math.inf)] == [
        None
    ] * 3


@pytest.mark.parametrize(
    "url, host, path, source",
    [
        ("https://a.example:8/b/c/?source=x%20y#z", "a.example:8", "b/c/", "x%20y#z"),
        ("a.example?source=&source=2", "a.example", "", None),
        ("android-app://a.example", "a.example", "/a.example", None),
        ("http://a.example", "a.example", "a.example", None),
        ("HTTP://a/?old_source=1source=2", "HTTP:", "/a/", "1"),
        ("", "", "", None),
        (None, None, None, None),
    ],
)
def test_extracts_url_components(table, url, host, path, source):
    components = M.url_host("url"), M.url_path("url"), M.url_parameter("url", "source")
    assert_rows(table("url string", (url,)).select(*components), (host, path, source))


def test_any_value_and_bool_or_skip_nulls(table):
    df = table("k int, flag boolean", (1, None), (1, False), (2, None))
    agg_exprs = (
        M.any_value("flag"),
        M.any_value("flag", repeatable=False),
        M.bool_or("flag"),
    )
    assert_rows(
        df.groupBy("k").agg(*agg_exprs), (1, False, False, False), (2, None, None, None)
    )


def test_pivot_with_custom_aggregates_comparisons_and_names(table):
    shirts_df = table(
        "colour string, size int", *[("it's red", 1)] * 2, ("v1.0", 3), (None, 5)
    )
    pivoted_df = shirts_df.agg(
        *M.pivot("colour", ["V1.0", "green"], compare=F.ilike),
        *M.pivot(
            "colour",
            ["it's red"],
            agg=F.count_distinct,
            then_value=F.col("size"),
            else_value=None,
            slug_names=True,
        ),
        *M.pivot("size", [3], compare=operator.ge, prefix="from_", suffix="_up"),
    )
    assert pivoted_df.first().asDict() == {
        "V1.0": 1,
        "green": 0,
        "its_red": 1,
        "from_3_up": 2,
    }


@pytest.mark.parametrize(
    "misuse",
    [
        lambda: M.dateadd("fortnight", 1, "at"),
        lambda: M.datediff("a", "b", "week", week_start="friday"),
        lambda: M.last_day("at", "hour"),
        lambda: M.haversine_distance("a", "b", "c", "d", unit="m"),
        lambda: M.parse_text("text", "boolean"),
        lambda: M.pivot("label", ["a b", "A-B"], slug_names=True),
        M.safe_add,
        M.surrogate_key,
    ],
)
def test_invalid_arguments_raise_value_error(spark, misuse):
    with pytest.raises(ValueError):
        misuse()
