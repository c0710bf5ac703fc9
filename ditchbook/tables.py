"""Definitions of the registry, input and quarantine tables."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and key columns.

    ``legacy_times`` marks tables whose files may predate the migration to timezone-aware
    timestamps. ``partitioned_by`` names the partition column, with one directory per value.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    legacy_times: bool = False
    partitioned_by: str | None = None

    def with_columns(self, ddl: str) -> "Table":
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, schema=f"{self.schema}, {ddl}")


_SEEN_SCHEMA = "first_seen_at TIMESTAMP, last_seen_at TIMESTAMP"
_RESPONSE_SCHEMA = (
    "seq BIGINT, request_key STRING, status INT, body STRING, fetched_at TIMESTAMP"
)
_PAGE_SCHEMA = "seq BIGINT, request_key STRING, html STRING, fetched_at TIMESTAMP"

# Registry tables: one pair sourced from the JSON API and one from HTML pages.
API_SUBDIVISIONS = Table(
    "api_subdivisions",
    f"id STRING, name STRING, {_SEEN_SCHEMA}, last_scraped_at TIMESTAMP",
    ("id",),
)
API_ADDRESSES = Table(
    "api_addresses",
    f"id STRING, subdivision_id STRING, address STRING, {_SEEN_SCHEMA}",
    ("id",),
)
PAGE_SUBDIVISIONS = Table(
    "page_subdivisions",
    f"subdivision_id STRING, name STRING, {_SEEN_SCHEMA}",
    ("subdivision_id",),
    legacy_times=True,
)
PAGE_ADDRESSES = Table(
    "page_addresses",
    f"address_id STRING, subdivision_id STRING, address STRING, {_SEEN_SCHEMA}",
    ("address_id",),
    legacy_times=True,
)
REGISTRY_TABLES = (API_SUBDIVISIONS, API_ADDRESSES, PAGE_SUBDIVISIONS, PAGE_ADDRESSES)

# Fetcher landing tables: one row per request or saved page, numbered by ``seq`` in arrival order.
CATALOG_RESPONSES = Table("catalog_responses", _RESPONSE_SCHEMA, ("seq",))
SCHEDULE_RESPONSES = Table("schedule_responses", _RESPONSE_SCHEMA, ("seq",))
SEARCH_RESPONSES = Table("search_responses", _RESPONSE_SCHEMA, ("seq",))
CATALOG_PAGES = Table("catalog_pages", _PAGE_SCHEMA, ("seq",))
SCHEDULE_PAGES = Table("schedule_pages", _PAGE_SCHEMA, ("seq",))

# External inputs. Sightings and parcels arrive with duplicate rows.
SIGHTINGS = Table(
    "sightings",
    "seq BIGINT, member_id STRING, subdivision_id STRING, address STRING, observed_at TIMESTAMP",
    ("seq",),
)
PARCELS = Table(
    "parcels",
    "parcel_id BIGINT, streetnumb STRING, streetdir STRING, streetname STRING, streettype STRING",
    ("parcel_id",),
)
PARCEL_REVIEWS = Table(
    "parcel_reviews",
    "review_id BIGINT, member_id STRING, parcel_id BIGINT, is_match BOOLEAN, queued_at TIMESTAMP",
    ("review_id",),
)

# Quarantine tables: rejected inputs with their rejection reason. ``seq`` may restart in a later
# load, so the keys also include what was requested and when.
_FETCH_KEY = ("seq", "request_key", "fetched_at")
REJECTED_CATALOGS = Table(
    "rejected_catalogs", f"{_RESPONSE_SCHEMA}, reason STRING", _FETCH_KEY
)
REJECTED_SCHEDULES = Table(
    "rejected_schedules", f"{_RESPONSE_SCHEMA}, reason STRING", _FETCH_KEY
)
REJECTED_SEARCHES = Table(
    "rejected_searches", f"{_RESPONSE_SCHEMA}, reason STRING", _FETCH_KEY
)
REJECTED_SIGHTINGS = Table(
    "rejected_sightings",
    f"{SIGHTINGS.schema}, reason STRING",
    ("seq", "member_id", "observed_at"),
)
FAILED_PAGES = Table(
    "failed_pages",
    "reason STRING, seq BIGINT, request_key STRING, html STRING, artifact_name STRING",
    ("reason", "seq", "request_key", "artifact_name"),
)
