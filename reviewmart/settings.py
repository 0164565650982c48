"""Configuration for a warehouse run."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

DEFAULT_CUTOFF = "2020-01-01"


@dataclass(frozen=True)
class Settings:
    """Run settings for date filtering, the snapshot date and input handling.

    Attributes:
        cutoff: A date in yyyy-MM-dd format. Reviews and users are kept if their date is greater
            than the cutoff by string comparison. Defaults to the cutoff stored in the warehouse,
            or ``DEFAULT_CUTOFF`` for a new warehouse.
        snapshot_date: The create_date of all fact rows. Defaults to the run date.
        strict: Fail on a malformed line or an invalid review date instead of quarantining it.
        field_names: Maps column names to NDJSON field names where they differ.
        paths: Maps source names to an export file, directory or glob pattern. Other sources are
            discovered by name in the input directory.
    """

    cutoff: str | None = None
    snapshot_date: date | None = None
    strict: bool = False
    field_names: Mapping[str, str] = field(default_factory=dict)
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.cutoff and date.fromisoformat(self.cutoff).isoformat() != self.cutoff:
            raise ValueError(
                f"cutoff must be written as yyyy-MM-dd, not {self.cutoff!r}"
            )


# The landing tables are a snapshot as of this date; later changes arrive through the change feeds.
LANDED_SETTINGS = Settings(snapshot_date=date(2024, 1, 1))
