"""Export queries over the raw tables at a source location. These never call a real receiver."""

from pyspark.sql import DataFrame, SparkSession
from usagemill.export.reconciliation import reconcile
from usagemill.sources.raw import parquet_path, read_raw
from usagemill.sources.schemas import EVENT_CSV_LINES, FEATURE_EVENTS

# Rate limit for the stub receiver: 5,000 requests per second, versus 5 for a real receiver.
STUB_PAUSE_SECONDS = 0.0002
