"""Structured Streaming versions of the progress, agreement, current-decision
and validation jobs, for report files that keep arriving."""
