"""Tests that set-based replay of audit calls matches applying them sequentially."""

import json

import pytest

from martwright.audit import DETAILS_TABLE, HEADER_TABLE
from martwright.audit.replay import replay
from martwright.audit.run_log import logged_run
from martwright.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows


def replay_calls_sequentially(headers, details, calls):
    calls = sorted(calls, key=lambda call: call.call_id)
    runs = {row.run_id: list(row) for row in headers}
    attempts = [list(row) for row in details]
    existing_run_ids = set(runs)
    for call in calls:
        if call.hook == "run_start" and call.restart_id not in existing_run_ids:
            run_id = max(runs, default=0) + 1
            header_values = [
                call.invoke_id,
                call.user_id,
                call.called_at,
                None,
                "started",
                call.metadata,
            ]
            runs[run_id] = [run_id, *header_values]
    failed_invoke_ids = {
        c.invoke_id for c in calls if c.hook == "result" and c.status != "success"
    }
    for call in calls:
        matching_run_ids = [
            run_id for run_id, header in runs.items() if header[1] == call.invoke_id
        ]
        run_id = (
            max(matching_run_ids, default=None)
            if call.restart_id is None
            else call.restart_id
        )
        if call.hook == "run_end" and run_id in runs:
            status = "fail" if call.invoke_id in failed_invoke_ids else "success"
            runs[run_id][4:] = call.called_at, status, call.metadata
        if run_id is None or call.step_id is None:
            continue
        prior_attempts = [row for row in attempts if row[:2] == [run_id, call.step_id]]
        version = max((row[2] for row in prior_attempts), default=0)
        if call.hook == "entry":
            attempts.append(
                [run_id, call.step_id, version + 1, call.called_at, None, "entry", ""]
            )
        for row in (row for row in prior_attempts if row[2] == version):
            if call.hook == "exit":
                row[4:] = call.called_at, "end", ""
            if call.hook == "result":
                row[3:] = call.step_start, call.step_end, call.status, call.metadata
    return runs.values(), attempts


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_matches_sequential_reference(warehouse, table, splitting, seed):
    rows_by_table = generate_edge_case_tables(seed)
    table_names = ("run_log_header", "run_log_details", "hook_calls")
    input_dfs = [table(SCHEMAS[name], *rows_by_table[name]) for name in table_names]
    replay(warehouse, *input_dfs)
    headers, details = replay_calls_sequentially(*(df.collect() for df in input_dfs))
    assert_rows(warehouse.read(HEADER_TABLE), *headers)
    assert_rows(warehouse.read(DETAILS_TABLE), *details)


def test_audit_tables_track_status_during_run(warehouse):
    def get_statuses():
        return [
            row.status
            for name in (HEADER_TABLE, DETAILS_TABLE)
            for row in warehouse.read(name).collect()
        ]

    with logged_run(warehouse, metadata={"note": 'a "quoted" note'}) as run:
        with run.step("only"):
            assert get_statuses() == ["started", "entry"]
        assert get_statuses() == ["started", "end"]
    assert get_statuses() == ["success", "success"]
    header = warehouse.read(HEADER_TABLE).first()
    assert header.user_id and header.run_start <= header.run_end
    assert json.loads(header.run_metadata)["note"] == 'a "quoted" note'


def test_unknown_restart_id_creates_new_run(warehouse):
    for expected_run_id in (1, 2):
        with logged_run(warehouse, restart_id=99) as run:
            assert run.run_id == expected_run_id
