"""Options that control how a delivery is loaded."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadOptions:
    line_end: str | None = None
    """CSV line separator. By default, CRLF, LF and CR are all recognised."""

    strict: bool = False
    """Reject the whole batch if any value fails to cast, instead of rejecting only that row."""

    keep_reverts: bool = False
    """Deduplicate against only a line's latest version, so reverts to earlier values are kept."""

    ignore_case: bool = False
    """Ignore case when deduplicating rows and when validating against allowed values."""

    incremental: bool = False
    """Merge only new bronze versions into silver instead of running a full rebuild."""


DEFAULT_OPTIONS = LoadOptions()
