"""Split series at persistent level shifts, such as rebasings, using binary segmentation."""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cyclewatch.functions.exact import rounded_mean
from cyclewatch.operators.histories import scan_series
from cyclewatch.schemas import BIGINT, VALUE, schema

MIN_SEGMENT_ROWS = 12

# A split must reduce a segment's sum of squared deviations by more than this fraction.
MIN_GAIN = Fraction(4, 5)

_FLOAT_SLACK = 1 - 1e-6


def _find_best_split(ticks: np.ndarray) -> int | None:
    """Return the row count before the best split (the earliest on ties), or None if no split qualifies."""
    n = len(ticks)
    if n < 2 * MIN_SEGMENT_ROWS:
        return None
    offsets = ticks - ticks[0]
    deviations = offsets - offsets.mean()
    splits = np.arange(MIN_SEGMENT_ROWS, n - MIN_SEGMENT_ROWS + 1)
    gains = deviations.cumsum()[splits - 1] ** 2 * n / (splits * (n - splits))
    if gains.max() <= deviations @ deviations * float(MIN_GAIN) * _FLOAT_SLACK:
        return None

    # Floats only prefilter the candidates. Tie-breaking and the threshold check use exact arithmetic.
    exact_offsets = offsets.astype(object)
    prefix_sums = exact_offsets.cumsum()

    def exact_gain(split: int) -> Fraction:
        return Fraction(
            (n * prefix_sums[split - 1] - split * prefix_sums[-1]) ** 2,
            n * split * (n - split),
        )

    best_split = max(
        splits[gains >= gains.max() * _FLOAT_SLACK].tolist(), key=exact_gain
    )
    cost = exact_offsets @ exact_offsets - Fraction(prefix_sums[-1] ** 2, n)
    return best_split if exact_gain(best_split) > MIN_GAIN * cost else None


def _assign_segment_ids(ticks: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(ticks), dtype=bool)
    pending = [(0, len(ticks))]
    while pending:
        start, end = pending.pop()
        if split := _find_best_split(ticks[start:end]):
            is_boundary[start + split] = True
            pending += [(start, start + split), (start + split, end)]
    return is_boundary.cumsum()


def segment_series(observations: DataFrame) -> DataFrame:
    """Return one row per segment between level shifts, with its date range, row count and mean."""
    return (
        scan_series(observations, _assign_segment_ids, schema(segment=BIGINT))
        .groupBy("series_id", "segment")
        .agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("end_date"),
            count("*").alias("n_rows"),
            rounded_mean(col("value"), VALUE).alias("mean_value"),
        )
        .drop("segment")
    )
