"""The exchange's five API endpoints and their target tables and topics."""

from collections.abc import Iterable
from dataclasses import dataclass

from marketflow import schemas
from marketflow.operators.records import Field
from marketflow.schemas import TableSpec

TOPIC_PREFIX = "exchange"

# The poller's pagination limits.
DEFAULT_PAGE_SIZE = 1000
MAX_PAGES = 50


@dataclass(frozen=True, eq=False)
class Endpoint:
    """Ingestion settings for one API endpoint.

    `collection` is the response field that contains the records. Records from a `mutable` endpoint
    are upserted by key; otherwise only the first record for each key is kept.
    `generated_id` names a surrogate key column in the store, populated for new rows.
    """

    name: str
    collection: str
    fields: tuple[Field, ...]
    store: TableSpec
    lake: TableSpec
    paged: bool = False
    mutable: bool = False
    message_key: str | None = None
    generated_id: str | None = None

    @property
    def lake_fields(self) -> tuple[Field, ...]:
        """The endpoint's fields, mapped to lake column types."""
        return tuple(map(schemas.lake_field, self.fields))

    def topic(self, prefix: str = TOPIC_PREFIX) -> str:
        """Return the topic name for this endpoint."""
        return f"{prefix}-{self.name}"


SERIES = Endpoint(
    name="series",
    collection="series",
    fields=schemas.SERIES_FIELDS,
    store=schemas.STORE_SERIES,
    lake=schemas.LAKE_SERIES,
    mutable=True,
    message_key="ticker",
)
MARKETS = Endpoint(
    name="markets",
    collection="markets",
    fields=schemas.MARKET_FIELDS,
    store=schemas.STORE_MARKETS,
    lake=schemas.LAKE_MARKETS,
    paged=True,
    mutable=True,
    message_key="ticker",
)
TRADES = Endpoint(
    name="trades",
    collection="trades",
    fields=schemas.TRADE_FIELDS,
    store=schemas.STORE_TRADES,
    lake=schemas.LAKE_TRADES,
    paged=True,
    message_key="trade_id",
)
TAGS = Endpoint(
    name="tags",
    collection="tags_by_categories",
    fields=schemas.TAG_FIELDS,
    store=schemas.STORE_CATEGORY_TAGS,
    lake=schemas.LAKE_CATEGORY_TAGS,
)
SPORTS = Endpoint(
    name="sports",
    collection="filters_by_sports",
    fields=schemas.SPORT_FIELDS,
    store=schemas.STORE_SPORTS_FILTERS,
    lake=schemas.LAKE_SPORTS_FILTERS,
    generated_id="filter_id",
)

ENDPOINTS = (SERIES, MARKETS, TRADES, TAGS, SPORTS)


def select_endpoints(
    names: Iterable[str] | None = None, among: Iterable[Endpoint] = ENDPOINTS
) -> list[Endpoint]:
    """Return the named endpoints, deduplicated, or all of `among` if no names are given."""
    by_name = {endpoint.name: endpoint for endpoint in among}
    requested = list(dict.fromkeys(names or by_name))
    unknown = [name for name in requested if name not in by_name]
    if unknown:
        raise ValueError(
            f"No endpoint {', '.join(unknown)}; choose from {', '.join(by_name)}"
        )
    return [by_name[name] for name in requested]
