"""Explicit schemas for all input and stored tables, and the warehouse's column limits."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

VALUE = DecimalType(15, 4)
DIFFERENCE = DecimalType(16, 4)
MEAN = DecimalType(19, 8)
RATIO = DecimalType(10, 4)
WIDE_RATIO = DecimalType(24, 4)
PERCENTILE = DecimalType(5, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Landing tables written by the extraction step.

RAW_OBSERVATIONS = schema(
    seq=BIGINT,
    series_id=TEXT,
    observation_date=TEXT,
    value=TEXT,
    fetch_id=BIGINT,
    fetched_at=TIME,
)
SERIES_INFO = schema(
    fetch_id=BIGINT,
    series_id=TEXT,
    frequency_short=TEXT,
    units=TEXT,
    seasonal_adjustment_short=TEXT,
    notes=TEXT,
    fetched_at=TIME,
)
FETCH_LOG = schema(
    fetch_id=BIGINT,
    series_id=TEXT,
    fetched_at=TIME,
    start_date=DATE,
    http_status=INT,
    announced_rows=BIGINT,
    error_text=TEXT,
)
SOURCE_RESPONSES = schema(
    response_id=BIGINT, series_id=TEXT, fetched_at=TIME, http_status=INT, body=TEXT
)

# Manually maintained reference tables.

ECONOMIES = schema(
    economy_id=BIGINT, economy_name=TEXT, bloc_id=BIGINT, population=BIGINT
)
SERIES_CATALOG = schema(
    series_id=TEXT, title=TEXT, category=TEXT, economy_id=BIGINT, indicator=TEXT
)
RECESSION_LABELS = schema(economy_id=BIGINT, month_date=DATE, in_recession=INT)
LABEL_RULES = schema(
    rule_id=BIGINT,
    indicator=TEXT,
    metric=TEXT,
    lower_bound=VALUE,
    upper_bound=VALUE,
    priority=INT,
    label=TEXT,
)

# Warehouse tables.

READING_KEY = ["series_id", "observation_date"]
METRIC_TYPES = {
    "mom_change": RATIO,
    "yoy_change": RATIO,
    "rolling_avg_3m": VALUE,
    "rolling_avg_12m": VALUE,
    "z_score": RATIO,
    "percentile_rank": PERCENTILE,
}
METRIC_NUMBERS = ["value", *METRIC_TYPES]

SERIES_METADATA = schema(
    series_id=TEXT,
    title=TEXT,
    frequency=TEXT,
    units=TEXT,
    seasonal_adjustment=TEXT,
    category=TEXT,
    last_updated=TIME,
)
OBSERVATIONS = schema(
    series_id=TEXT, observation_date=DATE, value=VALUE, created_at=TIME
)
CALCULATED_METRICS = schema(
    series_id=TEXT, observation_date=DATE, value=VALUE, **METRIC_TYPES, created_at=TIME
)
LOAD_JOURNAL = schema(
    series_id=TEXT,
    run_time=TIME,
    title=TEXT,
    status=TEXT,
    reason=TEXT,
    n_inserted=BIGINT,
    n_revised=BIGINT,
    n_unchanged=BIGINT,
    bad_seq=BIGINT,
    bad_text=TEXT,
)

# Maximum length of each metadata column, in characters.
METADATA_LENGTHS = {
    "series_id": 50,
    "title": 255,
    "frequency": 20,
    "units": 100,
    "seasonal_adjustment": 50,
    "category": 100,
}
