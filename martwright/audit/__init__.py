"""Audit log for load runs: one header row per run and one detail row per step attempt."""

HEADER_TABLE = "audit.run_log_header"
DETAILS_TABLE = "audit.run_log_details"
