"""Audit logging: one run per drop date, with its status and row counts for each fact table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.dates import date_literals
from lanewise.functions.measures import explode_labels
from lanewise.operators.frames import (
    aggregate,
    conform_to_schema,
    with_labels,
    single_row_frame,
    union_by_name,
)
from lanewise.schema import RUN_AUDIT, RUNS_PER_RANGE, TABLE_AUDIT, Fact
from lanewise.sources.store import Store, Transaction
from lanewise.warehouse.verdicts import OUTCOMES

OUTCOME_COLUMNS = [f"{outcome}_rows" for outcome in OUTCOMES]
LAST_RUN_ID_KEY = "last_run_id"


@dataclass(frozen=True)
class Runs:
    """The runs of one job over ``days``, numbered from ``first_id``. They succeed or fail together."""

    job: str
    days: Sequence[date]
    window_days: int
    first_id: int
    started_at: str

    @property
    def last_id(self) -> int:
        return self.first_id + len(self.days) - 1

    def record_status(
        self, txn: Transaction, status: str, error: str | None = None
    ) -> None:
        """Upsert these runs into the run audit table, reading and rewriting only the affected partitions."""
        values = {
            "job": self.job,
            "reprocess_days": self.window_days,
            "started_at": self.started_at,
            "finished_at": None if status == "STARTED" else _utc_now(),
            "status": status,
            "error_message": error,
        }
        updates = self._numbered(txn.spark).withColumns(
            {name: F.lit(value) for name, value in values.items()}
        )
        partitions = range(
            self.first_id // RUNS_PER_RANGE, self.last_id // RUNS_PER_RANGE + 1
        )
        other_runs = txn.read(RUN_AUDIT, partitions).where(
            ~F.col("run_id").between(self.first_id, self.last_id)
        )
        txn.clear(RUN_AUDIT, partitions)
        txn.append(
            RUN_AUDIT,
            other_runs.union(conform_to_schema(updates, RUN_AUDIT.schema)).coalesce(1),
        )

    def record_counts(
        self, txn: Transaction, outcomes: Mapping[Fact, DataFrame]
    ) -> None:
        """Append one ``TABLE_AUDIT`` row per run and fact table, with zero counts if the feed had no rows.

        ``affected_rows`` follows the SQL upsert convention: an insert counts once, an update twice.
        """
        expected = self._numbered(txn.spark).withColumn(
            "table_name", explode_labels(outcomes)
        )
        outcome_counts = [
            with_labels(
                aggregate(df, ["run_date", "outcome"], rows="count(*)"), table_name=fact
            )
            for fact, df in outcomes.items()
        ]
        counts = aggregate(
            union_by_name([expected, *outcome_counts]),
            ["run_date", "table_name"],
            run_id="max(run_id)",
            **{
                f"{outcome}_rows": f"sum(if(outcome = '{outcome}', rows, 0))"
                for outcome in OUTCOMES
            },
        )
        audit_exprs = [
            "inserted_rows + 2 * updated_rows AS affected_rows",
            f"'{_utc_now()}' AS created_at",
        ]
        notes = [
            F.when(
                F.col("table_name") == fact.name,
                _describe_load_strategy(fact, self.window_days),
            )
            for fact in outcomes
        ]
        txn.append(
            TABLE_AUDIT,
            counts.selectExpr("*", *audit_exprs).withColumn(
                "notes", F.coalesce(*notes)
            ),
        )

    def _numbered(self, spark: SparkSession) -> DataFrame:
        run_dates = single_row_frame(spark).selectExpr(
            f"posexplode(array({date_literals(self.days)})) AS (position, run_date)"
        )
        return run_dates.selectExpr(
            f"{self.first_id}L + position AS run_id", "run_date"
        )


@contextmanager
def audited(
    store: Store, job: str, days: Sequence[date], window_days: int
) -> Iterator[tuple[Transaction, Runs]]:
    """Run the block in a transaction, recording its status as STARTED and then SUCCESS or FAILED.

    SUCCESS is committed atomically with the block's changes. On error, the changes are rolled back and the
    exception is recorded and re-raised. A run left in STARTED was killed and also committed no changes.
    """
    with store.transaction() as txn:
        runs = Runs(
            job,
            days,
            window_days,
            first_id=txn.notes.get(LAST_RUN_ID_KEY, 0) + 1,
            started_at=_utc_now(),
        )
        txn.notes[LAST_RUN_ID_KEY] = runs.last_id
        runs.record_status(txn, "STARTED")
    try:
        with store.transaction() as txn:
            yield txn, runs
            runs.record_status(txn, "SUCCESS")
    except Exception as error:
        with store.transaction() as txn:
            runs.record_status(txn, "FAILED", f"{type(error).__name__}: {error}")
        raise


def _describe_load_strategy(fact: Fact, window_days: int) -> str:
    key = ", ".join(fact.key)
    if fact.feed.immutable:
        return (
            f"appended where ({key}) was unseen, within a window of {window_days} days"
        )
    return f"upserted by ({key}), where the latest drop stands"


def _utc_now() -> str:
    """Return the current UTC time as a string that can be cast to ``TIMESTAMP_NTZ``."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
