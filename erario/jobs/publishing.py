"""The write-audit-publish workflow shared by all table builds."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import replace
from functools import partial
from types import TracebackType

from pyspark.sql import DataFrame

from erario.operators.constraints import enforce_constraints
from erario.plans.constraints import publish_constraints
from erario.plans.tables import GOLD, PLACE_FACTS, SILVER, Tables
from erario.session import ActionThreadPool, run_concurrently
from erario.sources.store import TableStore, Version

# Tables that grow with the number of municipalities are partitioned by year.
_PARTITION_COLUMNS = {
    **SILVER,
    **dict.fromkeys((*PLACE_FACTS, "revenue_potential"), "ano"),
}

# Tables in each stage depend only on tables in earlier stages.
_STAGES = (SILVER, ("dim_geography", "fiscal_autonomy", "tax_compliance"), GOLD)


class Build:
    """Context manager that stages, validates and publishes one silver or gold table.

    Inside the block, ``write`` stages the table's rows without exposing them to readers, while
    ``report`` computes report tables in the background. On exit, the table's key and required
    columns are validated before anything is published. After any error, readers still see the
    previous versions. ``counts``, the row count and ``origins`` are stored with the new version.
    """

    def __init__(
        self, store: TableStore, table: str, origins: Mapping[str, str] | None = None
    ):
        self.counts: dict[str, int] = {}
        self._store = store
        self._table = table
        self._origins = origins or {}
        self._partition_by = (
            [_PARTITION_COLUMNS[table]] if table in _PARTITION_COLUMNS else []
        )
        self._background = ActionThreadPool(store.spark)
        self._reports: list[Future[Version]] = []
        self._staged: list[Version] = []

    @classmethod
    def of(cls, tables: Tables, table: str) -> "Build":
        """Create a build whose origins are the current inputs in ``tables``."""
        return cls(tables.store, table, tables.input_origins(table))

    def __enter__(self) -> "Build":
        return self

    def write(self, df: DataFrame) -> DataFrame:
        """Stage the table's new rows and return them as read back from storage."""
        self._staged = [self._store.stage(self._table, df, self._partition_by)]
        return self._store.rows(self._staged[0])

    def write_screened(self, df: DataFrame) -> DataFrame:
        """Like ``write``, but route rejected rows to the table's quarantine."""
        self._staged = [
            *self._store.stage_screened(self._table, df, self._partition_by)
        ]
        return self._store.rows(self._staged[0])

    def report(self, name: str, build_report: Callable[[], DataFrame]) -> None:
        """Stage a report table in the background, to be published with the main table."""
        self._reports.append(
            self._background.start(lambda: self._store.stage(name, build_report()))
        )

    def __exit__(
        self, kind: type | None, error: object, traceback: TracebackType | None
    ) -> None:
        with self._background:
            if kind is None:
                self._check_and_publish()

    def _check_and_publish(self) -> None:
        version, *quarantine = self._staged
        df = self._store.rows(version)
        if not self._partition_by:
            # These tables have few rows per province, source or level, so a single task can
            # validate them without a shuffle.
            df = df.coalesce(1)
        constraints = publish_constraints(self._table, df.columns)
        counts = dict(self.counts)
        if constraints.key or "rows_written" not in counts:
            counts["rows_written"] = enforce_constraints(df, constraints, self._table)
        validated = replace(version, counts=counts, origins=self._origins)
        self._store.publish(
            *(report.result() for report in self._reports), *quarantine, validated
        )


def build_missing_tables(tables: Tables, *names: str) -> TableStore:
    """Build and validate any named tables missing from the store, skipping their reports."""

    def build_table(name: str) -> None:
        with Build(tables.store, name, tables.origins(name)) as build:
            build.write(tables[name])
        tables.forget(name)

    tables.keep("ledger")
    for stage in _STAGES:
        missing = [name for name in stage if name in names and name not in tables.store]
        run_concurrently(tables.spark, [partial(build_table, name) for name in missing])
    return tables.store
