"""Reading the source extracts.

``read_table`` reads one extract with its declared schema, so missing
columns come back as NULL and no type is inferred from the files.
``Sources`` bundles the extracts of one folder and offers the
de-duplicated views that the reports start from. The consultation and
status-log extracts carry exact repeated rows, and rows sharing their key are
copies, so the distinct rows of any projection that keeps the key hold one row
per key. ``distinct`` plans a hash aggregate on the projected columns, and
filters applied above it are pushed through it down to the Parquet scan, so a
job reads only the rows and columns it uses. Aggregates that copies cannot
change (min, max, max_by) read ``log_events`` without de-duplication.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quoteline.sources.schemas import SCHEMAS


# Status-log columns used by the jobs (the long free-text description is not).
LOG_COLUMNS = ("log_id", "counsel_id", "customer_id", "manager_id", "previous_counsel_status", "new_counsel_status",
               "log_type", "created_at")

# Consultation columns that the contract and cancellation jobs use.
CONTRACT_COLUMNS = ("counsel_id", "customer_id", "user_id", "channel_path", "counsel_status", "product_type",
                    "subscription_type", "vehicle_usage_code", "insurance_type", "join_insurer_code", "insurance_end_dt",
                    "join_completed_at", "counsel_manager_id", "is_renewal", "is_deleted", "created_at",
                    "is_self_family_contract")


def table_path(root: str, name: str) -> str:
    """Location of one extract below ``root``: a Parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read extract ``name`` from ``root`` with its declared, all-nullable schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Sources:
    """The extracts of one folder, read lazily with declared schemas."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_table(self, name: str, rows: DataFrame) -> Sources:
        """The same extracts with ``rows`` in place of extract ``name``."""
        return Sources(self.spark, self.root, self._cache | {name: rows})

    # Distinct views. Rows equal in the key are exact copies in these extracts.
    def applications(self, columns=None, distinct: bool = True) -> DataFrame:
        """One row per consultation (exact repeats dropped), optionally only ``columns``.

        With ``distinct=False`` the copies stay; a caller that joins on
        ``counsel_id`` first and de-duplicates after the join saves a shuffle,
        since the join's partitioning on the key already satisfies the
        de-duplication.
        """
        raw = self.raw("counsel_application")
        rows = raw.select(*columns) if columns else raw
        return rows.distinct() if distinct else rows

    def status_log(self) -> DataFrame:
        """One row per status-log entry (exact repeats dropped), without the free-text column."""
        return self.raw("counsel_status_log").select(*LOG_COLUMNS).distinct()

    def log_events(self) -> DataFrame:
        """Status-log rows as delivered (copies included), for min/max style aggregates."""
        return self.raw("counsel_status_log").select("log_id", "counsel_id", "new_counsel_status", "created_at")

    def vehicles(self) -> DataFrame:
        return self.raw("counsel_vehicle")

    def customers(self) -> DataFrame:
        return self.raw("customers")

    def users(self) -> DataFrame:
        return self.raw("users")

    def managers(self) -> DataFrame:
        return self.raw("manager")

    def ledger(self) -> DataFrame:
        return self.raw("ad_point_transactions")

    def codes(self) -> DataFrame:
        return self.raw("common_code")

    def changes(self) -> DataFrame:
        return self.raw("counsel_application_changes")

    def requests(self) -> DataFrame:
        return self.raw("comparison_request")

    def request_vehicles(self) -> DataFrame:
        return self.raw("comparison_request_vehicle")

    def estimates(self) -> DataFrame:
        return self.raw("comparison_estimate")


def sources(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)
