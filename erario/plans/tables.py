"""Name-based access to the eleven silver and gold tables, whether stored or derived."""

import hashlib
import uuid
from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from erario.columns import GOVERNMENT_LEVEL
from erario.operators.joins import broadcast_if_small
from erario.plans import dimensions, distribution, ledger, property_tax
from erario.plans.autonomy import compute_autonomy
from erario.plans.compliance import compute_compliance
from erario.plans.potential import estimate_potential
from erario.plans.revenue import RAW_COLUMNS, clean_revenue
from erario.plans.structure import describe_structure
from erario.plans.survey import clean_survey
from erario.scratch import materialize
from erario.session import run_concurrently
from erario.sources.raw import SOURCES, RawFolder
from erario.sources.store import TableStore

# Maps each silver table to its year column.
SILVER = {
    "silver_revenue": "ano_doc",
    "silver_property_tax": "ano_estadistica",
    "silver_survey": "ano",
}
DIMENSIONS = ("dim_geography", "dim_funding_source")
FACTS = (
    "fiscal_autonomy",
    "territorial_distribution",
    "government_level_distribution",
    "tax_compliance",
    "revenue_potential",
    "municipal_structure",
)
GOLD = (*DIMENSIONS, *FACTS)

# Fact tables at municipality-year grain, one per source.
PLACE_FACTS = ("fiscal_autonomy", "tax_compliance", "municipal_structure")

# Direct dependencies of each table and intermediate step.
INPUTS = {
    "level_lines": ("revenue_lines",),
    "annual_filings": ("tax_filings", "tax_forms"),
    "claims": ("annual_filings",),
    "typed_returns": ("survey_returns",),
    "silver_revenue": ("revenue_lines",),
    "silver_property_tax": ("claims", "entity_classes"),
    "silver_survey": ("typed_returns",),
    "ledger": ("silver_revenue", "dim_funding_source"),
    "dim_geography": ("ledger",),
    "fiscal_autonomy": ("ledger",),
    "territorial_distribution": ("ledger", "dim_geography"),
    "government_level_distribution": ("level_lines",),
    "tax_compliance": ("silver_property_tax",),
    "revenue_potential": ("tax_compliance",),
    "municipal_structure": ("silver_survey", "tax_compliance", "fiscal_autonomy"),
}

# Lineage key for tables built from corrected rows rather than the raw sources alone.
CORRECTIONS_KEY = "corrections"


def get_upstream_tables(name: str) -> set[str]:
    """Return the direct and transitive dependencies of a table."""
    return {
        upstream
        for parent in INPUTS.get(name, ())
        for upstream in (parent, *get_upstream_tables(parent))
    }


def rule_table_lineage(dim_funding_source: DataFrame) -> dict[str, str]:
    """Return the lineage of the small, manually maintained rule table as a hash of its rows."""
    serialized_rows = repr(sorted(map(tuple, dim_funding_source.collect())))
    return {"dim_funding_source": hashlib.sha256(serialized_rows.encode()).hexdigest()}


def _table(derive: Callable[["Tables"], DataFrame]) -> property:
    """Create a lazy property that reads the stored table named after the method, or derives it."""
    return property(
        lambda self: self._resolve(derive.__name__, derive), doc=derive.__doc__
    )


class Tables:
    """Catalog of a dataset's tables, accessible as attributes or via ``tables[name]``.

    Stored tables are read from ``store``, falling back to ``data_dir``. Any other table is
    derived lazily from its inputs, down to the raw sources in ``data_dir``, so Spark reads
    only the sources and columns that a result needs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store: TableStore | None = None
    ):
        self.spark = spark
        self.raw = RawFolder(spark, data_dir)
        input_store = TableStore(spark, data_dir)
        self.store = store or input_store
        self._stores = [store, input_store] if store else [input_store]
        self._origins: dict[str, dict[str, str]] = {}
        self._run = uuid.uuid4().hex
        self._kept: set[str] = set()
        self._resolved: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def building(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> "Tables":
        """Create the catalog for a job that writes to ``output_dir`` or a scratch directory."""
        return cls(spark, data_dir, TableStore(spark, output_dir))

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def keep(self, *names: str) -> "Tables":
        """Mark tables to be materialized when derived, to avoid recomputing them on every read.

        Marking ``ledger`` also pre-aggregates it, so all revenue aggregates share a single scan.
        """
        self._kept.update(names)
        return self

    def fetch(self, *names: str) -> dict[str, DataFrame]:
        """Return several tables keyed by name, running any eager work concurrently."""
        dfs = run_concurrently(
            self.spark, [partial(getattr, self, name) for name in names]
        )
        return dict(zip(names, dfs))

    def use(self, name: str, df: DataFrame) -> "Tables":
        """Override a step with corrected rows for all subsequently derived tables."""
        self._origins[name] = {**self.origins(name), CORRECTIONS_KEY: self._run}
        self._resolved[name] = df
        return self

    def from_sources(self) -> "Tables":
        """Return a catalog that reuses the funding rules and derives the rest from raw sources."""
        derived = Tables(self.spark, self.raw.root)
        derived.raw, derived._stores = self.raw, []
        derived._resolved["dim_funding_source"] = self.dim_funding_source
        return derived

    def forget(self, name: str) -> None:
        """Invalidate a table's memoized DataFrame and lineage, e.g. after building it."""
        self._resolved.pop(name, None)
        self._origins.pop(name, None)

    def origins(self, name: str) -> dict[str, str]:
        """Return the lineage of ``self[name]``: the fingerprints of its sources and rules."""
        with self._locks.setdefault(f"origins of {name}", Lock()):
            if name not in self._origins:
                self._origins[name] = self._find_origins(name)
            return self._origins[name]

    def input_origins(self, name: str) -> dict[str, str]:
        """Merge the lineage of a table's current inputs, marking conflicts as ``mixed``."""
        merged = {}
        for lineage in map(self.origins, INPUTS.get(name, ())):
            merged |= {
                key: digest if merged.get(key, digest) == digest else "mixed"
                for key, digest in lineage.items()
            }
        return merged

    def changed_origins(self, name: str) -> set[str]:
        """Return the lineage keys of a stored table whose fingerprints have changed.

        Compares against the same table in ``data_dir`` if that is a separate directory containing
        it, and otherwise against the current rules and the available raw sources.
        """
        stored = self.store.current(name)
        input_store = self._stores[-1]
        if not stored:
            return set()
        if input_store.root != self.store.root and name in input_store:
            return {
                key
                for key, _ in input_store.current(name).origins.items()
                ^ stored.origins.items()
            }
        return {
            key
            for key, digest in stored.origins.items()
            if self.origins(key).get(key, digest) != digest
        }

    def by_region(self, name: str) -> DataFrame:
        """Return a municipality-year table with ``macro_region`` added, ``(none)`` if unknown."""
        return dimensions.with_macro_region(*self.fetch(name, "dim_geography").values())

    def _holder(self, name: str) -> TableStore | None:
        is_table = name in SILVER or name in GOLD
        return next(
            (store for store in self._stores if is_table and name in store), None
        )

    def _resolve(self, name: str, derive: Callable[["Tables"], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name in self._resolved:
                return self._resolved[name]
            if store := self._holder(name):
                df = store.read(name)
            else:
                df = materialize(derive(self)) if name in self._kept else derive(self)
            return self._resolved.setdefault(name, df)

    def _find_origins(self, name: str) -> dict[str, str]:
        store = self._holder(name)
        if name in SOURCES:
            return {name: self.raw.fingerprint(name)} if name in self.raw else {}
        if store:
            return dict(store.current(name).origins)
        if name == "dim_funding_source":
            return rule_table_lineage(self.dim_funding_source)
        return self.input_origins(name)

    @_table
    def revenue_lines(self) -> DataFrame:
        """Raw ledger. CSV reads list the columns cleaning needs, as Spark cannot prune them."""
        columns = RAW_COLUMNS if self.raw.is_published("revenue_lines") else ()
        return self.raw.revenue_lines(*columns)

    @_table
    def level_lines(self) -> DataFrame:
        """Raw ledger projected to the four columns needed for totals by government level."""
        return self.raw.revenue_lines(
            "ano_doc", GOVERNMENT_LEVEL, *distribution.LEVEL_AMOUNTS
        )

    @_table
    def annual_filings(self) -> DataFrame:
        """Raw filings that cover a full year."""
        return property_tax.annual_filings(self.raw.tax_filings(), self.raw.tax_forms())

    @_table
    def claims(self) -> DataFrame:
        """Top-ranked candidate values from the filings, used to resolve ``silver_property_tax``."""
        return property_tax.select_top_candidates(self.annual_filings)

    @_table
    def typed_returns(self) -> DataFrame:
        """Cleaned survey responses that feed ``silver_survey``."""
        return clean_survey(self.raw.survey_returns())

    @_table
    def silver_revenue(self) -> DataFrame:
        """Typed regional and local revenue lines."""
        return clean_revenue(self.revenue_lines)

    @_table
    def silver_property_tax(self) -> DataFrame:
        """Resolved property-tax measures per entity and year."""
        return property_tax.resolve_property_tax(self.claims, self.raw.entity_classes())

    @_table
    def silver_survey(self) -> DataFrame:
        """Typed survey responses."""
        return self.typed_returns

    @_table
    def ledger(self) -> DataFrame:
        """``silver_revenue`` in additive form, for aggregation by location, level and year."""
        lines = ledger.build_additive_ledger(
            self.silver_revenue, self.dim_funding_source
        )
        return ledger.aggregate_ledger(lines) if "ledger" in self._kept else lines

    @_table
    def dim_geography(self) -> DataFrame:
        """Provinces with their names and macro-region."""
        return broadcast_if_small(
            dimensions.geography(dimensions.extract_provinces(self.ledger))
        )

    @_table
    def dim_funding_source(self) -> DataFrame:
        """Funding sources and their role in the autonomy formula."""
        return dimensions.build_dim_funding_source(self.spark)

    @_table
    def fiscal_autonomy(self) -> DataFrame:
        """Revenue mix and autonomy per municipality and year."""
        return compute_autonomy(self.ledger)

    @_table
    def territorial_distribution(self) -> DataFrame:
        """Budget and revenue per macro-region, department, level and year."""
        self.keep("ledger")
        return distribution.aggregate_by_territory(self.ledger, self.dim_geography)

    @_table
    def government_level_distribution(self) -> DataFrame:
        """Budget and revenue per government level and year, including the national level."""
        return distribution.aggregate_by_level(
            distribution.raw_totals_by_level(self.level_lines)
        )

    @_table
    def tax_compliance(self) -> DataFrame:
        """Billed and collected property tax per municipality and year."""
        return compute_compliance(self.silver_property_tax)

    @_table
    def revenue_potential(self) -> DataFrame:
        """Peer benchmark and untapped tax per municipality and year."""
        self.keep("tax_compliance")
        return estimate_potential(self.tax_compliance)

    @_table
    def municipal_structure(self) -> DataFrame:
        """Staffing, management instruments and compliance per municipality and year."""
        return describe_structure(
            self.silver_survey, self.tax_compliance, self.fiscal_autonomy
        )
