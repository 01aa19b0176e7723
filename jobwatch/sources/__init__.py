"""Reading scheduler tables and the stored snapshot mart."""

from jobwatch.sources.tables import (
    SchedulerTables,
    clean_history,
    conform_history,
    quarantined_history,
    source_scan,
)

__all__ = ["SchedulerTables", "clean_history", "conform_history", "quarantined_history", "source_scan"]
