"""File size and retention policies shared by maintenance planning and execution."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from cirrolake.functions.dates import to_naive_utc

TARGET_FILE_BYTES = 512 * 1024 * 1024

# Files below this fraction of the target size count as small.
SMALL_FILE_RATIO = 0.75


@dataclass(frozen=True)
class RetentionPolicy:
    """A version expires only if it is older than ``max_age`` and not among the latest ``keep_last`` versions."""

    max_age: timedelta = timedelta(days=7)
    keep_last: int = 5

    def __post_init__(self) -> None:
        if self.keep_last < 1:
            raise ValueError(
                "keep_last must be at least 1, or the current version could expire"
            )

    def cutoff(self, run_time: datetime) -> datetime:
        """Return the retention cutoff. Versions committed at or after it are retained."""
        return to_naive_utc(run_time) - self.max_age
