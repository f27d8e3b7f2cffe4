"""Read-only access to the raw layer.

Each source in a raw folder is a Parquet table ``<name>.parquet``, a file ``<name>.csv``, or a
folder ``<name>/`` of the original published files. All formats yield the same columns.
"""

import hashlib
import logging
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, shiftleft
from pyspark.sql.types import StructType

from erario.columns import INSTRUMENT_PREFIX
from erario.operators.constraints import accepted_rows, rejected_rows
from erario.scratch import materialize, materialize_and_measure
from erario.sources import files, schemas
from erario.sources.deliveries import Delivery
from erario.sources.store import TableStore

log = logging.getLogger(__name__)

SOURCES = (
    "revenue_lines",
    "tax_filings",
    "tax_forms",
    "entity_classes",
    "survey_returns",
)
CORRECTIONS = ("revenue_files", "survey_archives")

_SCHEMAS = {
    "revenue_lines": schemas.REVENUE_LINES,
    "revenue_files": schemas.REVENUE_LINES,
    "tax_filings": schemas.TAX_FILINGS,
    "tax_forms": schemas.TAX_FORMS,
    "entity_classes": schemas.ENTITY_CLASSES,
}


class IncompleteDeliveryError(ValueError):
    """Raised when files that a table depends on are missing or unreadable."""


class Published:
    """The yearly CSV files and archives of a source, all of which must be readable.

    Malformed records are excluded from ``rows`` and quarantined in ``rejected``. ``account`` holds
    the accepted and rejected counts per file.
    """

    def __init__(self, delivery: Delivery):
        self._delivery = delivery
        rejected_df = rejected_rows(delivery.records([]))
        self.rejected, metrics = materialize_and_measure(rejected_df, n=count("*"))
        self.n_rejected: int = metrics["n"]
        self.account = materialize(delivery.account(self.rejected))
        if self.account.isEmpty():
            raise IncompleteDeliveryError(f"{delivery.source} has no files")
        raise_for_file_status(self.account, "unread", "unreadable")
        if self.n_rejected:
            log.warning(
                "Left out %d malformed records of %s", self.n_rejected, delivery.source
            )

    def rows(self, columns: Sequence[str]) -> DataFrame:
        """Return valid records cast to the schema, with a ``line_no`` in file and record order.

        If ``columns`` is non-empty, only those columns are parsed.
        """
        schema = get_delivery_schema(self._delivery)
        schema = StructType([schema[name] for name in columns or schema.names])
        records_df = self._delivery.texts.records(_published_columns(schema))
        line_no = shiftleft("file_no", 36) + col("record_no")
        return schemas.conform_to_schema(
            accepted_rows(records_df).withColumn("line_no", line_no), schema
        )


class RawFolder:
    """Reader for the seven raw sources under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: dict[str, Published] = {}
        self._locks = {source: Lock() for source in SOURCES}

    def __contains__(self, source: str) -> bool:
        return self._find(source) is not None

    def revenue_lines(self, *columns: str) -> DataFrame:
        """Read all or selected ledger columns: one row per budget line and month, with no key."""
        return self._table("revenue_lines", columns)

    def tax_filings(self) -> DataFrame:
        """Read property-tax declarations per entity, reporting round, form, year and month."""
        return self._table("tax_filings")

    def tax_forms(self) -> DataFrame:
        """Read the form titles for each reporting round."""
        return self._table("tax_forms")

    def entity_classes(self) -> DataFrame:
        """Read the history of entity class assignments (A to G)."""
        return self._table("entity_classes")

    def survey_returns(self) -> DataFrame:
        """Read the yearly municipal survey."""
        return self._table("survey_returns")

    def delivery(self, source: str, store: TableStore | None = None) -> Delivery:
        """Return a source's files, numbered by the manifest in ``store`` if one is given."""
        return Delivery(self.spark, source, self._locate(source), store)

    def is_published(self, source: str) -> bool:
        """Return whether a source exists as its original published files rather than Parquet."""
        return source in self and not self._locate(source).endswith(".parquet")

    def published(self, source: str) -> Published:
        """Return a source's published files, scanned on first access and then cached."""
        with self._locks[source]:
            if source not in self._published:
                self._published[source] = Published(self.delivery(source))
            return self._published[source]

    def fingerprint(self, source: str) -> str:
        """Return a hash of the names, sizes and modification times of a source's files."""
        listing = [
            file.identity for file in files.list_files(self.spark, self._locate(source))
        ]
        return hashlib.sha256(repr(listing).encode()).hexdigest()

    def _table(self, source: str, columns: Sequence[str] = ()) -> DataFrame:
        location = self._locate(source)
        reader = self.spark.read
        if not location.endswith(".parquet"):
            return self.published(source).rows(columns)
        df = (
            reader.schema(_SCHEMAS[source]) if source in _SCHEMAS else reader
        ).parquet(location)
        return df.select(*columns) if columns else df

    def _find(self, source: str) -> str | None:
        candidates = (
            f"{self.root}/{source}{suffix}" for suffix in (".parquet", ".csv", "")
        )
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def _locate(self, source: str) -> str:
        if location := self._find(source):
            return location
        raise FileNotFoundError(
            f"{self.root} holds no {source}.parquet, {source}.csv or {source}/"
        )


def get_delivery_schema(
    delivery: Delivery, survey_columns: Sequence[str] | None = None
) -> StructType:
    """Return a delivery's schema. Survey instrument columns come from file headers unless given."""
    if delivery.source in _SCHEMAS:
        return _SCHEMAS[delivery.source]
    return schemas.survey_returns(
        survey_columns or delivery.texts.columns(INSTRUMENT_PREFIX)
    )


def read_text_records(
    delivery: Delivery, survey_columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the columns in a delivery's schema as strings, with rejected records flagged."""
    return delivery.records(
        _published_columns(get_delivery_schema(delivery, survey_columns))
    )


def raise_for_file_status(file_audit_df: DataFrame, *statuses: str) -> None:
    """Raise ``IncompleteDeliveryError`` if any file has one of the given statuses."""
    if (
        failed_files := file_audit_df.filter(col("status").isin(*statuses))
        .orderBy("file_name")
        .take(20)
    ):
        raise IncompleteDeliveryError(
            ", ".join(f"{row.file_name} is {row.status}" for row in failed_files)
        )


def _published_columns(schema: StructType) -> list[str]:
    return [name for name in schema.names if name != "line_no"]
