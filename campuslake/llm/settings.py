"""Session settings that text operators change while one step runs."""

from __future__ import annotations

from campuslake.session import settings

__all__ = ["ROWS_PER_BATCH", "settings"]

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
