"""Configuration options for warehouse loads."""

from __future__ import annotations

from dataclasses import dataclass

from lanewise.functions.dates import DEFAULT_WINDOW_DAYS


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how drops are loaded.

    window_days: length of the lookback window for event dates, ending on and including the drop date.
    strict: fail the run on a broken reference or a missing value, instead of quarantining the row.
    keep_names: preserve the names of existing customers, products, carriers and warehouses.
    keep_newest_promise: ignore a promise whose change time is earlier than that of the one it would replace.
    accept_late_parents: accept a row even if its parent first arrived in a later drop.
    """

    window_days: int = DEFAULT_WINDOW_DAYS
    strict: bool = False
    keep_names: bool = False
    keep_newest_promise: bool = False
    accept_late_parents: bool = False


DEFAULT_OPTIONS = LoadOptions()
