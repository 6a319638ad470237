"""UTC timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime

# Default `now` for jobs, fixed so that results are reproducible.
# The CLI passes the wall-clock time instead.
SNAPSHOT_TIME = datetime(2025, 3, 31, 12, tzinfo=UTC)

HOUR_MICROS = 3600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> str:
    """Format `dt` as a SQL timestamp literal."""
    return f"TIMESTAMP '{to_utc(dt).isoformat()}'"


def add_micros(ts: str, micros: int) -> str:
    """Add `micros` elapsed microseconds to `ts`, unaffected by daylight saving time."""
    return f"timestamp_micros(unix_micros({ts}) + {micros})"


def micros_between(start: str, end: str) -> str:
    """Compute the microseconds from `start` to `end`; negative if `end` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def utc_hour(ts: str) -> str:
    """Truncate `ts` to the hour in UTC."""
    return f"timestamp_seconds(floor(unix_seconds({ts}) / 3600) * 3600)"


def utc_date(ts: str) -> str:
    """Extract the UTC date from `ts`."""
    return f"date_from_unix_date(cast(floor(unix_seconds({ts}) / 86400) AS int))"


def format_utc(ts: str) -> str:
    """Format `ts` in UTC, truncated to the second, e.g. '2025-03-31 09:30:00'."""
    utc_ntz = (
        f"timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return f"cast({utc_ntz} AS string)"


def format_utc_minute(ts: str) -> str:
    """Format `ts` in UTC, truncated to the minute, e.g. '2025-03-31 09:30'."""
    return f"substring_index({format_utc(ts)}, ':', 2)"
