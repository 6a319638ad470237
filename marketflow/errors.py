"""Exceptions that callers can handle."""


class MarketflowError(Exception):
    """Base class for marketflow errors."""


class MissingTableError(MarketflowError):
    """A table was never created or has been dropped."""


class ConcurrentWriteError(MarketflowError):
    """A write was not committed because another job modified the table concurrently."""


class ConstraintError(MarketflowError):
    """Rows were rejected because of a duplicate key, a missing value or a disallowed value."""


class LoadsPausedError(MarketflowError):
    """A load was started while ingestion was paused."""


class LoadFailedError(MarketflowError):
    """Some endpoints failed to load entirely. The rest were loaded; both outcomes are logged."""


class StreamFailedError(MarketflowError):
    """Some streams failed. Their checkpoints have not advanced, so restarting loses no data."""


class BackupError(MarketflowError):
    """A backup could not be created or is not restorable."""


class SemanticError(MarketflowError):
    """A semantic query uses an unknown or ambiguous name, or would double-count rows."""
