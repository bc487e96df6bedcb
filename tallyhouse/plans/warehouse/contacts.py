"""SCD Type 2 history of user contact details, built from the archived account extracts.

Each extract is a full snapshot taken at midnight. A version spans consecutive snapshots in
which a user has the same name, email and phone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.defaults import AUDIT_DATES, BUSINESS_DATE
from tallyhouse.functions.times import DAYS_PER_YEAR, as_datetime, moment
from tallyhouse.operators import versions
from tallyhouse.operators.diff import diff_snapshots
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.versions import ACTIVE, END, START, HistorySchema
from tallyhouse.plans.shop.extract import deduplicate_users
from tallyhouse.plans.shop.profiles import CONTACT_COLUMNS
from tallyhouse.session import materialize, scratch_folder
from tallyhouse.sources.history_table import HistoryTable
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import (
    ACTIVITY,
    MEMBERSHIPS,
    TRANSACTIONS,
    USER_EXTRACTS,
    USERS,
)

CONTACT_HISTORY_LAYOUT = HistorySchema(
    "user_sk",
    "user_id",
    {"user_id": "bigint", **dict.fromkeys(CONTACT_COLUMNS, "string")},
)


def get_snapshot_times(raw_extracts: DataFrame) -> list[datetime]:
    """Return sorted snapshot times, one per extract date, including those with no clean rows."""
    date_rows = raw_extracts.select("extract_date").distinct().collect()
    return sorted(as_datetime(row.extract_date) for row in date_rows)


def build_contact_snapshots(raw_extracts: DataFrame) -> DataFrame:
    """Return the latest clean row per user and extract, with the snapshot time as its start."""
    snapshot_time = col("extract_date").cast("timestamp_ntz").alias(START)
    contacts = USER_EXTRACTS.clean(raw_extracts).select(
        *CONTACT_HISTORY_LAYOUT.columns, snapshot_time, "row_pos"
    )
    return latest_per_key(contacts, ["user_id", START], ["row_pos"]).drop("row_pos")


def build_contact_versions(raw_extracts: DataFrame) -> DataFrame:
    """Build the contact history from extracts without assigning surrogate keys or storing it."""
    snapshots = build_contact_snapshots(raw_extracts)
    snapshot_times = get_snapshot_times(raw_extracts)
    periods = versions.snapshots_to_periods(snapshots, snapshot_times)
    return versions.merge_adjacent_periods(periods, "user_id", CONTACT_COLUMNS)


def load_extracts(history: HistoryTable, raw_extracts: DataFrame) -> None:
    """Merge full extracts into the history table, whether new, late-arriving or already loaded."""
    history.load_snapshots(
        build_contact_snapshots(raw_extracts), get_snapshot_times(raw_extracts)
    )


def repair_with_late_extract(
    history: HistoryTable, raw_extract: DataFrame
) -> DataFrame:
    """Load a late-arriving extract and return each version with its ``repair_action``."""
    previous_versions = history.versions().select(
        "user_id", START, struct(END).alias("before")
    )
    load_extracts(history, raw_extract)
    action = (
        when(col("before").isNull(), "new_start")
        .when(col("before")[END].eqNullSafe(col(END)), "kept")
        .otherwise("end_changed")
    )
    return (
        history.versions()
        .join(previous_versions, ["user_id", START], "left")
        .select(
            *CONTACT_HISTORY_LAYOUT.columns,
            START,
            END,
            ACTIVE,
            action.alias("repair_action"),
        )
    )


def _build_history_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> HistoryTable:
    history = HistoryTable(
        spark, target or scratch_folder(spark, "contacts"), CONTACT_HISTORY_LAYOUT
    )
    load_extracts(history, USER_EXTRACTS.read(spark, data_dir))
    return history


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify accounts as inserted, updated, deleted or unchanged since the latest extract."""
    extracts = USER_EXTRACTS.read(spark, data_dir)
    # Filter on a literal date so Parquet predicate pushdown skips the older extracts.
    (latest_date,) = extracts.agg(F.max("extract_date")).first()
    previous = build_contact_snapshots(
        extracts.where(col("extract_date") == lit(latest_date))
    ).drop(START)
    current = deduplicate_users(USERS.read_clean(spark, data_dir)).select(
        *CONTACT_HISTORY_LAYOUT.columns
    )
    return diff_snapshots(current, previous, ["user_id"])


def contact_history_backfill(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild and store the contact history from all archived extracts in one pass."""
    return _build_history_table(spark, data_dir, target).versions().drop("user_sk")


def history_surrogate_keys(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Append contact versions in batches, assigning contiguous surrogate keys across batches."""
    history = HistoryTable(
        spark, target or scratch_folder(spark, "contacts"), CONTACT_HISTORY_LAYOUT
    )
    extracts = USER_EXTRACTS.read(spark, data_dir)
    staging = TableStore(spark, scratch_folder(spark, "batches"))
    files_by_start = staging.write_split(
        build_contact_versions(extracts), col(START).cast("string")
    )
    for start, files in sorted(files_by_start.items()):
        history.append(staging.scan(files), datetime.fromisoformat(start))
    return history.versions().select("user_sk", "user_id", START)


def history_expire_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = BUSINESS_DATE,
    dormant_days: int = DAYS_PER_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Expire the active contact versions of users with no activity for ``dormant_days`` days."""
    history = _build_history_table(spark, data_dir, target)
    is_recent = col("activity_date") >= moment(as_of - timedelta(days=dormant_days))
    active_users = (
        ACTIVITY.read_clean(spark, data_dir)
        .where(is_recent)
        .select("user_id")
        .distinct()
    )
    dormant_keys = materialize(
        history.active().join(active_users, "user_id", "left_anti").select("user_sk")
    )
    history.expire(dormant_keys, as_of)
    return (
        history.versions()
        .join(dormant_keys.withColumn("expired_now", lit(True)), "user_sk", "left")
        .fillna(False, ["expired_now"])
        .drop("user_sk")
    )


def history_as_of(
    spark: SparkSession, data_dir: str, *, moments: tuple[date, ...] = AUDIT_DATES
) -> DataFrame:
    """Return user contact details as of each date in ``moments``."""
    history = build_contact_versions(USER_EXTRACTS.read(spark, data_dir))
    return versions.as_of(history, moments).select(
        "as_of", *CONTACT_HISTORY_LAYOUT.columns, START
    )


def history_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the contact history to a change feed with each column's old and new value."""
    history = build_contact_versions(USER_EXTRACTS.read(spark, data_dir))
    return versions.build_change_log(history, "user_id", CONTACT_COLUMNS)


def transactions_with_user_version(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write a fact table linking each transaction to the user version valid at the time."""
    root = target or scratch_folder(spark, "star")
    history = _build_history_table(spark, data_dir, f"{root}/contacts").versions()
    payments = TRANSACTIONS.read_clean(spark, data_dir).select(
        "row_pos",
        "user_id",
        "transaction_time",
        col("transaction_amount").alias("amount"),
    )
    facts = versions.point_in_time_join(
        payments, history, "user_id", "transaction_time", "row_pos"
    )
    store = TableStore(spark, f"{root}/facts")
    store.replace({"transactions": facts.select(*payments.columns, "user_sk", "email")})
    return store.read("transactions")


def history_integrity_audit(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Run history integrity checks on memberships.

    Flags duplicate ids, inverted or overlapping periods, and multiple active periods per user.
    """
    periods = MEMBERSHIPS.read_clean(spark, data_dir).select(
        "row_pos",
        "membership_id",
        "user_id",
        col("purchase_date").alias(START),
        col("expiry_date").alias(END),
        (col("expiry_date") > moment(as_of)).alias(ACTIVE),
    )
    return versions.find_integrity_violations(
        materialize(periods), "membership_id", "user_id", "row_pos"
    )
