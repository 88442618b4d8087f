"""Schema definitions for the raw tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Documented plan types (lowest to highest tier) and acquisition channels.
PLANS = ("free", "pro", "enterprise")
CHANNELS = ("organic", "social", "paid", "referral")


class MissingColumnError(ValueError):
    """Raised when a raw table is missing a required column."""


@dataclass(frozen=True, eq=False)
class RawTable:
    """A raw table's schema: column types by name and its business date column, `own_date`.

    Only some jobs need the `optional` columns; for example, incremental jobs need `loaded_at`.
    """

    name: str
    required: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)
    own_date: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """Data types by column name, required columns first."""
        return self.required | self.optional

    @property
    def ddl(self) -> str:
        """The full schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast the declared columns of `df` to their declared types and drop all other columns."""
        input_cols = {name.lower(): col(name) for name in df.columns}
        missing = [name for name in self.required if name not in input_cols]
        if missing:
            raise MissingColumnError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )
        target_types = {
            name: dtype for name, dtype in self.types.items() if name in input_cols
        }
        return df.select(
            *(
                input_cols[name].cast(dtype).alias(name)
                for name, dtype in target_types.items()
            )
        )


MEMBERS = RawTable(
    "members",
    required={
        "member_id": "bigint",
        "plan_type": "string",
        "acquisition_channel": "string",
        "signup_date": "date",
    },
    optional={"loaded_at": "timestamp_ntz"},
    own_date="signup_date",
)
FEATURE_EVENTS = RawTable(
    "feature_events",
    required={
        "member_id": "bigint",
        "event_date": "date",
        "feature": "string",
        "event_name": "string",
    },
    optional={"loaded_at": "timestamp_ntz"},
    own_date="event_date",
)
DAILY_METRICS = RawTable(
    "daily_metrics",
    required={"member_id": "bigint", "metric_date": "date"},
    optional={
        "step_count": "int",
        "sleep_minutes": "int",
        "loaded_at": "timestamp_ntz",
    },
    own_date="metric_date",
)
SESSIONS = RawTable(
    "sessions",
    required={
        "member_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "device_type": "string",
    },
    own_date="session_start",
)
SUBSCRIPTIONS = RawTable(
    "subscriptions",
    required={
        "member_id": "bigint",
        "plan_type": "string",
        "start_date": "date",
        "end_date": "date",
        "auto_renew": "boolean",
    },
    own_date="start_date",
)
EXPERIMENT_ASSIGNMENTS = RawTable(
    "experiment_assignments",
    required={
        "member_id": "bigint",
        "experiment_id": "string",
        "variant": "string",
        "assignment_date": "date",
    },
    own_date="assignment_date",
)
EVENT_CSV_LINES = RawTable(
    "event_csv_lines",
    required={"file_name": "string", "line_no": "bigint", "line_text": "string"},
)
ERASURE_REQUESTS = RawTable(
    "erasure_requests",
    required={"member_id": "bigint"},
    optional={"requested_at": "timestamp_ntz"},
)

RAW_TABLES = (
    MEMBERS,
    FEATURE_EVENTS,
    DAILY_METRICS,
    SESSIONS,
    SUBSCRIPTIONS,
    EXPERIMENT_ASSIGNMENTS,
    EVENT_CSV_LINES,
    ERASURE_REQUESTS,
)
