"""Schemas for the four sources and the bronze, silver and gold tables."""

from dataclasses import dataclass

from reviewmart.sources.table import SINGLE_PARTITION, Partitioning, Table

# Count columns for each type of compliment a user can receive.
COMPLIMENTS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)


@dataclass(frozen=True, eq=False)
class Source:
    """A dataset exported by the site, with its landing table and schema."""

    name: str
    landed_table: str
    columns: dict[str, str]

    @property
    def key(self) -> str:
        """The name of the ID column of a business, review or user document."""
        return f"{self.name}_id"


BUSINESS = Source(
    "business",
    "raw_businesses",
    {
        "business_id": "string",
        "name": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "latitude": "double",
        "longitude": "double",
        "stars": "double",
        "review_count": "bigint",
        "is_open": "bigint",
        "attributes": "string",
        "categories": "string",
        "hours": "string",
    },
)
REVIEW = Source(
    "review",
    "raw_reviews",
    {
        "review_id": "string",
        "user_id": "string",
        "business_id": "string",
        "stars": "double",
        "date": "string",
        "text": "string",
        "useful": "bigint",
        "funny": "bigint",
        "cool": "bigint",
    },
)
USER = Source(
    "user",
    "raw_users",
    {
        "user_id": "string",
        "name": "string",
        "review_count": "bigint",
        "member_since": "string",
        "friends": "string",
        "useful": "bigint",
        "funny": "bigint",
        "cool": "bigint",
        "fans": "bigint",
        "elite": "string",
        "average_stars": "double",
        **dict.fromkeys(COMPLIMENTS, "bigint"),
    },
)
STATE = Source(
    "state",
    "raw_states",
    {"name": "string", "abbreviation": "string", "region": "string"},
)

JSON_SOURCES = (BUSINESS, REVIEW, USER)
SOURCES = (*JSON_SOURCES, STATE)

LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line": "string"}
CHANGE_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
}
DELETE_COLUMNS = {**CHANGE_COLUMNS, "source": "string", "document_id": "string"}

# Ingestion writes documents and malformed lines in one pass, as two partitions of the raw table.
DOCUMENTS = "documents"
QUARANTINE = "quarantine"
RAW = {
    source: Table(
        "raw",
        source.name,
        {
            "line_id": "bigint",
            "file_name": "string",
            "malformed_line": "string",
            **source.columns,
        },
        Partitioning(
            "part", f"if(malformed_line IS NULL, '{DOCUMENTS}', '{QUARANTINE}')"
        ),
        key=(source.key,),
    )
    for source in JSON_SOURCES
}

BRONZE = {
    source: Table(
        "bronze",
        source.name,
        {name: dtype for name, dtype in source.columns.items() if name != "is_open"},
        SINGLE_PARTITION,
        key=() if source is STATE else (source.key,),
    )
    for source in SOURCES
}
BRONZE_JSON_TABLES = tuple(BRONZE[source] for source in JSON_SOURCES)

SILVER_BUSINESS = Table(
    "silver",
    "business",
    {
        "business_id": "string",
        "state": "string",
        "name": "string",
        "categories": "array<string>",
        "city": "string",
        "stars": "double",
        "review_count": "bigint",
    },
    SINGLE_PARTITION,
    key=("business_id",),
)
# Dates without a valid yyyy-MM prefix share one partition, so malformed values cannot inflate the
# partition count.
SILVER_REVIEW = Table(
    "silver",
    "review",
    REVIEW.columns,
    Partitioning(
        "review_month",
        "if(date RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])-', left(date, 7), 'unknown')",
    ),
    key=("review_id",),
)
SILVER_USER = Table("silver", "user", USER.columns, SINGLE_PARTITION, key=("user_id",))
SILVER_STATE = Table(
    "silver", "state", {"state": "string", "state_name": "string", "region": "string"}
)

DIM_STATE = Table(
    "gold",
    "dim_state_mapping",
    {
        "state_id": "bigint",
        "state": "string",
        "state_name": "string",
        "region_name": "string",
    },
)
DIM_CATEGORY = Table(
    "gold", "dim_category", {"category_id": "bigint", "category_name": "string"}
)
DIM_BUSINESS = Table(
    "gold",
    "dim_business_data",
    {"business_id": "string", "name": "string", "city": "string", "state": "string"},
    SINGLE_PARTITION,
    key=("business_id",),
)
DIM_USER = Table(
    "gold",
    "dim_user",
    {
        "user_id": "string",
        "name": "string",
        "member_since": "date",
        "elite": "string",
        "friends": "string",
    },
    SINGLE_PARTITION,
    key=("user_id",),
)
BRIDGE = Table(
    "gold",
    "bridge_business_category",
    {"business_id": "string", "category_id": "bigint"},
    SINGLE_PARTITION,
    key=("business_id",),
)
FACT_BUSINESS = Table(
    "gold",
    "fact_business_data",
    {
        "business_id": "string",
        "stars": "double",
        "review_count": "bigint",
        "create_date": "date",
    },
    SINGLE_PARTITION,
    key=("business_id",),
)
FACT_USER = Table(
    "gold",
    "fact_user_metrics",
    {
        "user_id": "string",
        "review_count": "bigint",
        "average_stars": "double",
        "useful_votes": "bigint",
        "funny_votes": "bigint",
        "cool_votes": "bigint",
        "fans": "bigint",
        "compliment_total": "bigint",
        "friends_count": "bigint",
        "is_elite": "boolean",
        "elite_year_count": "bigint",
        "create_date": "date",
    },
    SINGLE_PARTITION,
    key=("user_id",),
)
FACT_REVIEW = Table(
    "gold",
    "fact_review",
    {
        "review_id": "string",
        "user_id": "string",
        "business_id": "string",
        "stars": "double",
        "useful": "bigint",
        "funny": "bigint",
        "cool": "bigint",
        "review_text": "string",
        "review_date": "date",
        "review_year": "bigint",
        "review_yearmonth": "string",
        "create_date": "date",
    },
    Partitioning("review_yearmonth"),
    key=("review_id",),
)

# Omit the text column to avoid another full scan of it. The complete reviews remain in silver.
INVALID_REVIEW_DATES = Table(
    "quarantine",
    "invalid_review_dates",
    {name: dtype for name, dtype in REVIEW.columns.items() if name != "text"},
    SINGLE_PARTITION,
    key=("review_id",),
)
DUPLICATE_USERS = Table(
    "audit",
    "duplicate_users",
    {"user_id": "string", "row_count": "bigint"},
    SINGLE_PARTITION,
)
MULTI_REVIEW_BUSINESSES = Table(
    "audit", "multi_review_businesses", {"business_id": "string", "row_count": "bigint"}
)

SILVER_TABLES = (SILVER_BUSINESS, SILVER_REVIEW, SILVER_USER, SILVER_STATE)
DIMENSIONS = (DIM_STATE, DIM_CATEGORY, DIM_BUSINESS, DIM_USER)
FACTS = (FACT_BUSINESS, FACT_USER, FACT_REVIEW)
GOLD_TABLES = (*DIMENSIONS, BRIDGE, *FACTS)

# Document-level tables derived from each source, in layer order.
DOWNSTREAM_TABLES = {
    BUSINESS: (
        RAW[BUSINESS],
        BRONZE[BUSINESS],
        SILVER_BUSINESS,
        FACT_BUSINESS,
        DIM_BUSINESS,
        BRIDGE,
    ),
    REVIEW: (
        RAW[REVIEW],
        BRONZE[REVIEW],
        SILVER_REVIEW,
        FACT_REVIEW,
        INVALID_REVIEW_DATES,
    ),
    USER: (RAW[USER], BRONZE[USER], SILVER_USER, FACT_USER, DIM_USER),
}

SUMMARY_VIEW = "vw_business_performance_summary"
