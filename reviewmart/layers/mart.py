"""Unified access to all tables in the data model, whether materialized or derived on demand."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.layers import bronze, gold, silver
from reviewmart.schemas import Source
from reviewmart.settings import DEFAULT_CUTOFF, Settings
from reviewmart.sources.landed import read_landed
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """Entry point for reading the tables in the data model.

    Materialized tables are read from the warehouse. All others are derived lazily from their
    upstream tables, back to the landed documents in ``data_dir``. The same report can therefore run
    on a built warehouse or, without writing anything, directly on landed documents.
    """

    data_dir: str
    warehouse: Warehouse
    settings: Settings = Settings()
    opened_on: date = field(default_factory=lambda: datetime.now(UTC).date())

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = Settings()
    ) -> "Mart":
        """Open a directory containing either a built warehouse or landed documents."""
        return cls(data_dir, Warehouse(spark, data_dir), settings)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def snapshot_date(self) -> Column:
        return F.lit(self.settings.snapshot_date or self.opened_on)

    def cutoff(self, source: Source) -> str:
        """Resolve the cutoff from settings, then the source's table metadata, then the default."""
        return self.settings.cutoff or self.remembered_cutoff(source) or DEFAULT_CUTOFF

    def remembered_cutoff(self, source: Source) -> str | None:
        return self._first_cutoff(schemas.DOWNSTREAM_TABLES.get(source, ()))

    def provenance(self, table: Table) -> dict[str, Any]:
        """Return the current ``inputs`` and ``cutoff`` for a table's completion marker."""
        source = next(
            (
                source
                for source, downstream in schemas.DOWNSTREAM_TABLES.items()
                if table in downstream
            ),
            None,
        )
        upstream = _get_upstream_tables(table)
        return {
            "inputs": {t.folder: self.warehouse.write_id(t.folder) for t in upstream},
            "cutoff": source and (self._first_cutoff(upstream) or self.cutoff(source)),
        }

    def raw(self, source: Source) -> DataFrame:
        """Read all of a source's records from a loaded export, falling back to landed documents."""
        if source is schemas.STATE:
            # The state list is loaded directly into bronze, unfiltered.
            table, partitions = schemas.BRONZE[source], None
        else:
            table = schemas.RAW[source]
            partitions = [schemas.DOCUMENTS]
        if self.warehouse.has(table):
            return self.warehouse.read(table, partitions).select(*source.columns)
        return read_landed(self.spark, self.data_dir, source)

    def __getitem__(self, table: Table) -> DataFrame:
        return (
            self.warehouse.read(table)
            if self.warehouse.has(table)
            else self.derive(table)
        )

    def derive(self, table: Table) -> DataFrame:
        """Compute a table from its inputs, even if it is already materialized."""
        return _TABLE_BUILDERS[table](self)

    def _first_cutoff(self, tables: Iterable[Table]) -> str | None:
        cutoffs = (
            self.warehouse.completion(t).cutoff for t in tables if self.warehouse.has(t)
        )
        return next(filter(None, cutoffs), None)


def _get_upstream_tables(table: Table) -> list[Table]:
    """Return all transitive dependencies of a table, direct parents first."""
    parents = _PARENTS.get(table, ())
    return list(
        dict.fromkeys(
            [*parents, *(t for parent in parents for t in _get_upstream_tables(parent))]
        )
    )


def _build_bronze(source: Source, mart: Mart) -> DataFrame:
    return bronze.select(mart.raw(source), source, mart.cutoff(source))


_PARENTS: dict[Table, tuple[Table, ...]] = {
    **{schemas.BRONZE[source]: (raw,) for source, raw in schemas.RAW.items()},
    schemas.SILVER_BUSINESS: (schemas.BRONZE[schemas.BUSINESS],),
    schemas.SILVER_REVIEW: (schemas.BRONZE[schemas.REVIEW],),
    schemas.SILVER_USER: (schemas.BRONZE[schemas.USER],),
    schemas.SILVER_STATE: (schemas.BRONZE[schemas.STATE],),
    schemas.DIM_STATE: (schemas.SILVER_STATE,),
    schemas.DIM_CATEGORY: (schemas.SILVER_BUSINESS,),
    schemas.DIM_BUSINESS: (schemas.SILVER_BUSINESS,),
    schemas.DIM_USER: (schemas.SILVER_USER,),
    schemas.BRIDGE: (schemas.SILVER_BUSINESS, schemas.DIM_CATEGORY),
    schemas.FACT_BUSINESS: (schemas.SILVER_BUSINESS,),
    schemas.FACT_USER: (schemas.SILVER_USER,),
    schemas.FACT_REVIEW: (schemas.SILVER_REVIEW,),
    schemas.INVALID_REVIEW_DATES: (schemas.SILVER_REVIEW,),
    schemas.DUPLICATE_USERS: (schemas.SILVER_USER,),
    schemas.MULTI_REVIEW_BUSINESSES: (schemas.FACT_REVIEW,),
}
_TABLE_BUILDERS: dict[Table, Callable[[Mart], DataFrame]] = {
    **{
        table: partial(_build_bronze, source)
        for source, table in schemas.BRONZE.items()
    },
    schemas.SILVER_BUSINESS: lambda m: silver.businesses(
        m[schemas.BRONZE[schemas.BUSINESS]]
    ),
    schemas.SILVER_REVIEW: lambda m: silver.reviews(m[schemas.BRONZE[schemas.REVIEW]]),
    schemas.SILVER_USER: lambda m: silver.users(m[schemas.BRONZE[schemas.USER]]),
    schemas.SILVER_STATE: lambda m: silver.states(m[schemas.BRONZE[schemas.STATE]]),
    schemas.DIM_STATE: lambda m: gold.dim_state(m[schemas.SILVER_STATE]),
    schemas.DIM_CATEGORY: lambda m: gold.dim_category(m[schemas.SILVER_BUSINESS]),
    schemas.DIM_BUSINESS: lambda m: gold.dim_business(m[schemas.SILVER_BUSINESS]),
    schemas.DIM_USER: lambda m: gold.dim_user(m[schemas.SILVER_USER]),
    schemas.BRIDGE: lambda m: gold.bridge(
        m[schemas.SILVER_BUSINESS], m[schemas.DIM_CATEGORY]
    ),
    schemas.FACT_BUSINESS: lambda m: gold.fact_business(
        m[schemas.SILVER_BUSINESS], m.snapshot_date
    ),
    schemas.FACT_USER: lambda m: gold.fact_user(
        m[schemas.SILVER_USER], m.snapshot_date
    ),
    schemas.FACT_REVIEW: lambda m: gold.fact_review(
        m[schemas.SILVER_REVIEW], m.snapshot_date
    ),
    schemas.INVALID_REVIEW_DATES: lambda m: gold.invalid_review_dates(
        m[schemas.SILVER_REVIEW].drop("text")
    ),
    schemas.DUPLICATE_USERS: lambda m: gold.find_duplicate_keys(
        m[schemas.SILVER_USER], "user_id"
    ),
    schemas.MULTI_REVIEW_BUSINESSES: lambda m: gold.find_duplicate_keys(
        m[schemas.FACT_REVIEW], "business_id"
    ),
}
