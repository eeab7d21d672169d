from __future__ import annotations

from datetime import date, timedelta

import pytest

from lanewise.schema import RUN_AUDIT, RUNS_PER_RANGE
from lanewise.warehouse.audit import audited
from tests.support import corrupt_files, values


def test_run_does_not_read_or_rewrite_old_audit_partitions(store):
    run_dates = [
        date(2020, 1, 1) + timedelta(days=offset) for offset in range(RUNS_PER_RANGE)
    ]
    with audited(store, "history", run_dates, 3):
        pass
    assert values(store.read(RUN_AUDIT).groupBy("status").count()) == [
        ("SUCCESS", RUNS_PER_RANGE)
    ]
    old_partition_path, _ = store.paths(RUN_AUDIT)
    corrupt_files([old_partition_path])

    with pytest.raises(ZeroDivisionError), audited(store, "latest", run_dates[-1:], 3):
        raise ZeroDivisionError
    assert old_partition_path in store.paths(RUN_AUDIT)
    assert values(store.read(RUN_AUDIT, [1]), "run_id", "job", "status") == [
        (RUNS_PER_RANGE, "history", "SUCCESS"),
        (RUNS_PER_RANGE + 1, "latest", "FAILED"),
    ]
