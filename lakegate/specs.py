"""Table contracts shared by the change-data and claims jobs.

Everything here is configuration: which columns a merged table must have, how
its rows are keyed, which columns the quality gate null-checks and how strict
it is, and the typed schema of the claims fact table.  The jobs take these as
parameters, so a deployment with other tables passes its own specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Bookkeeping columns that the change feed adds to every landed row image.
CHANGE_LOG_COLUMNS = ("change_seq", "commit_ts", "landed_ts", "run_date", "run_hour")

# Order in which change images of one key are ranked: the newest commit wins,
# and the feed sequence number breaks commit-time ties.
CHANGE_ORDER = ("commit_ts", "change_seq")

# Slice of the landing zone: landing date and the four-hour slot start.
SLICE = ("run_date", "run_hour")
SLOT_HOURS = 4


@dataclass(frozen=True)
class MergedTable:
    """A production table that is kept current from a change feed."""

    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    null_checked: tuple[str, ...] = ()
    null_threshold: float | None = None
    checked: bool = False


# The three merged tables: expected column names, merge keys, gate-checked
# columns and the gate's null-rate threshold.  subscription_changes is merged
# without any quality check.
CUSTOMER_EVENTS = MergedTable(
    name="customer_events",
    columns=("customer_id", "event_id", "event_type", "event_timestamp", "metadata"),
    keys=("customer_id", "event_id"),
    null_checked=("customer_id", "event_type", "event_timestamp"),
    null_threshold=0.05,
    checked=True,
)
CUSTOMER_PROFILE = MergedTable(
    name="customer_profile",
    columns=("customer_id", "segment", "risk_tier", "created_at", "updated_at"),
    keys=("customer_id",),
    null_checked=("customer_id", "segment"),
    null_threshold=0.02,
    checked=True,
)
SUBSCRIPTION_CHANGES = MergedTable(
    name="subscription_changes",
    columns=("customer_id", "subscription_id", "change_type", "effective_date"),
    keys=("customer_id", "subscription_id"),
)

MERGED_TABLES = (CUSTOMER_EVENTS, CUSTOMER_PROFILE, SUBSCRIPTION_CHANGES)

# Spark DDL of the merged tables, used where a stream needs a declared schema.
MERGED_DDL = {
    "customer_events": "customer_id BIGINT, event_id BIGINT, event_type STRING, "
    "event_timestamp TIMESTAMP_NTZ, metadata STRING",
    "customer_profile": "customer_id BIGINT, segment STRING, risk_tier STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "subscription_changes": "customer_id BIGINT, subscription_id BIGINT, "
    "change_type STRING, effective_date DATE",
}
CHANGE_LOG_DDL = "change_seq BIGINT, {body}, commit_ts TIMESTAMP_NTZ, landed_ts TIMESTAMP_NTZ, run_date DATE, run_hour INT"


def change_ddl(table: MergedTable) -> str:
    """DDL of a landed change table: sequence, row image, commit/landing stamps, slice."""
    return CHANGE_LOG_DDL.format(body=MERGED_DDL[table.name])


@dataclass(frozen=True)
class FeedLayout:
    """Where each merged table's landed changes and production snapshot live."""

    changes: dict[str, str] = field(default_factory=dict)
    production: dict[str, str] = field(default_factory=dict)


# Names of the landed change tables and production tables in a table folder.
DEFAULT_LAYOUT = FeedLayout(
    changes={
        "customer_events": "cdc_events",
        "customer_profile": "cdc_profiles",
        "subscription_changes": "cdc_subscriptions",
    },
    production={
        "customer_events": "prod_events",
        "customer_profile": "prod_profiles",
        "subscription_changes": "prod_subscriptions",
    },
)

# Replication status that lets a slice be processed; compared exactly.
RUNNING_STATUS = "running"

# ---------------------------------------------------------------------------
# Claims lake
# ---------------------------------------------------------------------------

# Text columns of a landed bronze claim row, in landing order.
BRONZE_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "service_date",
    "claim_amount",
    "diagnosis_code",
    "procedure_code",
    "claim_status",
    "loaded_at",
    "notes",
    "source_system",
    "run_date",
    "file_name",
)
# Declared schema of bronze, silver and gold rows: all claim fields as text.
BRONZE_DDL = ", ".join(f"{c} {'DATE' if c == 'run_date' else 'STRING'}" for c in BRONZE_COLUMNS)

# The claims fact table: nine typed claim fields plus the run date stamp.
FACT_COLUMNS = (
    ("claim_id", "string"),
    ("member_id", "string"),
    ("provider_id", "string"),
    ("service_date", "date"),
    ("claim_amount", "double"),
    ("diagnosis_code", "string"),
    ("procedure_code", "string"),
    ("claim_status", "string"),
    ("loaded_at", "timestamp_ntz"),
    ("partition_date", "date"),
)
FACT_NAMES = tuple(n for n, _ in FACT_COLUMNS)
FACT_DDL = ", ".join(f"{n} {t}" for n, t in FACT_COLUMNS)

# A layer may lose at most this share of rows before the run halts.
MAX_ROW_DROP = 0.05

# Object names in a lake listing that are not data files.
MARKER_NAME = "_SUCCESS"
TEMP_SUFFIX = ".tmp"
