"""Window specifications and frames shared by most operators."""

from pyspark.sql import Window, WindowSpec


def date_ordered_window(*partition_columns: str) -> WindowSpec:
    """Return a window ordered by ascending date and partitioned by the given columns (default: `series_id`)."""
    return Window.partitionBy(*(partition_columns or ["series_id"])).orderBy(
        "observation_date"
    )


def whole(window: WindowSpec) -> WindowSpec:
    """Set the frame to the entire partition. It is evaluated in the same pass as the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the frame to the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
