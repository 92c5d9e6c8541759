"""Scalar column functions shared by the sync and the marts."""

from martsync.functions.time import (
    POLL_EPOCH,
    POLL_SECONDS,
    effective_version,
    local_now,
    poll_time,
    to_date,
    whole_seconds,
)

__all__ = [
    "POLL_EPOCH",
    "POLL_SECONDS",
    "effective_version",
    "local_now",
    "poll_time",
    "to_date",
    "whole_seconds",
]
