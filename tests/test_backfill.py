"""Tests that backfills load rows exactly once, in order, and resume using only the target table."""

import json
from dataclasses import replace
from datetime import date

import pytest

from martwright.audit import DETAILS_TABLE
from martwright.plans.models import BackfillModel, QueryModel, RunFailed, run_models
from martwright.sinks.backfill import Backfill, insert_by_period, get_period_boundaries
from tests.support import assert_rows, at

TABLE_NAME = "shop.history"
MONTHLY_BACKFILL = Backfill("moment", "2024-01-31", "2024-05-01", period="month")
IN_RANGE = [
    "2024-01-31 00:00:00.000001",
    "2024-02-29",
    "2024-03-10 02:30",
    "2024-03-30",
    "2024-04-30 23:59:59.998999",
]
OUT_OF_RANGE = ["2024-01-31", "2024-04-30 23:59:59.999", "2024-05-01"]


def rows(*timestamps):
    return [(at(timestamp),) for timestamp in timestamps]


@pytest.fixture
def source(table):
    return table("moment timestamp_ntz", (None,), *rows(*IN_RANGE, *OUT_OF_RANGE))


@pytest.mark.parametrize(
    "reading", [{}, {"slices_per_scan": 3}, {"source_is_by_time": True}]
)
def test_backfill_is_idempotent_and_contiguous_after_short_month(
    warehouse, source, reading
):
    backfill = replace(MONTHLY_BACKFILL, **reading)
    row_counts = insert_by_period(warehouse, TABLE_NAME, source, backfill)
    assert [
        (str(time_slice.end.date()), count) for time_slice, count in row_counts.items()
    ] == [
        ("2024-02-29", 2),
        ("2024-03-31", 2),
        ("2024-04-30", 0),
        ("2024-05-31", 1),
    ]
    assert sum(insert_by_period(warehouse, TABLE_NAME, source, backfill).values()) == 0
    assert_rows(warehouse.read(TABLE_NAME), *rows(*IN_RANGE))


def test_dates_are_treated_as_midnight_timestamps(warehouse, table):
    days = [(date(2024, 1, day),) for day in (1, 2, 8, 9, 15)]
    weekly_backfill = Backfill("day", date(2024, 1, 1), date(2024, 1, 15))
    row_counts = insert_by_period(
        warehouse, TABLE_NAME, table("day date", *days), weekly_backfill
    )
    assert list(row_counts.values()) == [2, 1, 0]
    assert_rows(warehouse.read(TABLE_NAME), *days[1:4])


def fails_in_march(df, piece):
    if piece.number == 1:
        raise OSError("made to fail")
    return df


def test_failed_backfill_resumes_with_same_run_id(warehouse, source):
    warehouse.replace_table("raw.moments", source)
    query = "SELECT * FROM {moments} WHERE moment IS NOT NULL"
    query_model = QueryModel("shop.known", ["raw.moments"], query)
    backfill_model = BackfillModel(TABLE_NAME, query_model.target, MONTHLY_BACKFILL)
    with pytest.raises(RunFailed) as exc_info:
        run_models(
            warehouse, [query_model, replace(backfill_model, transform=fails_in_march)]
        )
    assert (
        run_models(
            warehouse, [query_model, backfill_model], restart_id=exc_info.value.run_id
        )
        == 1
    )
    assert_rows(warehouse.read(TABLE_NAME), *rows(*IN_RANGE))
    attempts_df = warehouse.read(DETAILS_TABLE).where("step_id = 'history'")
    first_attempt, retry_attempt = attempts_df.sort("version_id").collect()
    assert (first_attempt.status, retry_attempt.status) == ("error", "success")
    assert json.loads(retry_attempt.step_metadata)["rows_inserted"] == 3


def test_no_slice_is_committed_after_failed_slice(warehouse, source):
    with pytest.raises(OSError):
        insert_by_period(
            warehouse, TABLE_NAME, source, MONTHLY_BACKFILL, fails_in_march
        )
    assert_rows(warehouse.read(TABLE_NAME), *rows(*IN_RANGE[:2]))
    assert not (warehouse.root / "shop/history").children("pending*")
    insert_by_period(warehouse, TABLE_NAME, source, MONTHLY_BACKFILL)
    assert_rows(warehouse.read(TABLE_NAME), *rows(*IN_RANGE))


def test_late_arriving_rows_require_full_refresh(warehouse, source, table):
    insert_by_period(warehouse, TABLE_NAME, source, MONTHLY_BACKFILL, max_slices=1)
    updated_df = source.union(table("moment timestamp_ntz", *rows("2024-02-02")))
    assert (
        sum(
            insert_by_period(
                warehouse, TABLE_NAME, updated_df, MONTHLY_BACKFILL
            ).values()
        )
        == 3
    )
    insert_by_period(
        warehouse, TABLE_NAME, updated_df, MONTHLY_BACKFILL, full_refresh=True
    )
    assert_rows(warehouse.read(TABLE_NAME), *rows(*IN_RANGE, "2024-02-02"))


def test_empty_transform_output_reports_zero_rows(warehouse, source):
    def find_duplicate_timestamps(df, _):
        return df.groupBy("moment").count().where("count > 1").join(df, "moment")

    for transform in (find_duplicate_timestamps, lambda df, _: df.where("false")):
        row_counts = insert_by_period(
            warehouse,
            TABLE_NAME,
            source,
            MONTHLY_BACKFILL,
            transform,
            full_refresh=True,
        )
        assert list(row_counts.values()) == [0] * 4


def test_backfill_is_noop_when_target_is_past_stop_date(warehouse, source, table):
    warehouse.replace_table(
        TABLE_NAME, table("moment timestamp_ntz", *rows("2025-01-01"))
    )
    assert insert_by_period(warehouse, TABLE_NAME, source, MONTHLY_BACKFILL) == {}


def test_stop_date_defaults_to_now(source):
    yearly_backfill = Backfill("moment", "2024-01-01", period="year")
    boundaries = get_period_boundaries(source.limit(0), yearly_backfill).first()
    assert boundaries.start_timestamp == at("2024-01-01")
    assert boundaries.num_periods == boundaries.stop_timestamp.year - 2023


def test_invalid_backfill_raises_before_writing(warehouse, source):
    for field, start in (("", "2024-01-01"), ("moment", None)):
        with pytest.raises(ValueError):
            Backfill(field, start)
    with pytest.raises(ValueError):
        insert_by_period(
            warehouse, TABLE_NAME, source, Backfill("absent", "2024-01-01")
        )
    with pytest.raises(ValueError):
        insert_by_period(
            warehouse,
            TABLE_NAME,
            source,
            MONTHLY_BACKFILL,
            lambda df, _: df.toDF("renamed"),
        )
    assert not warehouse.exists(TABLE_NAME)
