"""Schema and partitioning definitions for stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.errors import SchemaMismatchError


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column.

    It is either part of the table schema, or derived from the SQL ``expression`` on every write and
    hidden from readers.
    """

    column: str
    expression: str | None = None

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.expr(self.expression or self.column)

    def stored_value(self) -> Column:
        """Return the stored partition value of a scanned row, cast to string."""
        return F.col(self.column).cast("string")


# Spark stages a partition overwrite and swaps it in on commit, whereas a full table overwrite
# deletes the data first. A single-partition table can therefore be overwritten from its own rows.
SINGLE_PARTITION = Partitioning("edition", "'current'")
SINGLE_PARTITION_FOLDER = "edition=current"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A directory of Parquet files with a declared schema.

    Attributes:
        key: The merge key columns, used to match rows for deletion. Values need not be unique.
        order: The columns that files are sorted by, so filters on them can skip row groups.
    """

    layer: str
    name: str
    columns: dict[str, str]
    partitioning: Partitioning | None = None
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        """The table's path relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    def check(self, df: DataFrame) -> None:
        """Raise if the DataFrame's column names, order or types differ from the declared schema."""
        expected_dtypes = list(self.columns.items())
        if df.dtypes != expected_dtypes:
            raise SchemaMismatchError(
                f"{self.folder} declares {expected_dtypes}, got {df.dtypes}"
            )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
