"""Rows that break a declared rule, listed for the owner of each source.

Rules are data: required columns, code sets and references, for one table or
for every table that has the column. A new rule needs no new code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.plans.quality import KEYED_TABLES
from quoteline.sources.schemas import SCHEMAS
from quoteline.sources.tables import Sources


@dataclass(frozen=True)
class Rule:
    """``column`` must not be NULL ('required'), be one of ``codes`` ('code') or a key of table ``parent`` ('reference').

    NULL breaks only the first kind. ``table`` limits the rule to one table.
    """

    kind: str
    column: str
    table: str | None = None
    codes: tuple[str, ...] = ()
    parent: str | None = None

    def applies(self, table: str) -> bool:
        names = SCHEMAS[table].names
        return self.table in (None, table) and self.column in names and (self.kind != "reference" or self.column != names[0])


RULES = (
    Rule("required", "is_deleted"),
    Rule("required", "business_card_status", "users"),
    Rule("required", "counsel_vehicle_id", "ad_point_transactions"),
    Rule("code", "registration_type", codes=("NEW_CAR", "USED_CAR", "RENEWAL")),
    Rule("code", "business_card_status", codes=("APPROVED", "REJECTED", "PENDING", "RE_SUBMITTED")),
    Rule("code", "request_status", codes=("WAITING", "PROCESSING", "COMPLETED", "CANCEL")),
    Rule("code", "employment_status", codes=("EMPLOYED", "ON_LEAVE", "RESIGNED")),
    Rule("code", "owner_type", codes=("INDIVIDUAL", "CORPORATE")),
    Rule("code", "type", "ad_point_transactions", ("ACCUMULATE", "WITHDRAW")),
    Rule("code", "status", "ad_point_transactions", ("PENDING", "COMPLETED", "REJECTED")),
    Rule("code", "source", "ad_point_transactions", ("SYSTEM", "EVENT")),
    Rule("reference", "customer_id", parent="customers"),
    Rule("reference", "user_id", "counsel_application", parent="users"),
    Rule("reference", "user_id", "ad_point_transactions", parent="users"),  # users.user_id is a login
    Rule("reference", "manager_id", parent="manager"),
    Rule("reference", "counsel_manager_id", parent="manager"),
    Rule("reference", "customer_manager_id", parent="manager"),
    Rule("reference", "counsel_id", parent="counsel_application"),
    Rule("reference", "renewal_origin_counsel_id", parent="counsel_application"),
    Rule("reference", "counsel_vehicle_id", parent="counsel_vehicle"),
    Rule("reference", "request_id", parent="comparison_request"),
    Rule("reference", "request_vehicle_id", parent="comparison_request_vehicle"),
    Rule("reference", "parent_estimate_id", parent="comparison_estimate"),
)


def _findings(rows: DataFrame, table: str, found: list) -> DataFrame:
    """One row for each of ``found`` (structs or NULL) that is not NULL, once for repeated source rows."""
    finding = F.explode(F.array_compact(F.array(*found))).alias("f")
    return rows.select(F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("row_id"), finding).select("table_name", "row_id", "f.*").distinct()


def source_repair_list(src: Sources, rules: tuple[Rule, ...] = RULES, tables=tuple(KEYED_TABLES)) -> DataFrame:
    """One row per distinct source row and column at fault: the rule it breaks and the value, as text."""
    own, references = [], []
    for table in tables:
        rows, mine = src.raw(table), [r for r in rules if r.applies(table)]
        checks = [F.when(F.col(r.column).isNull() if r.kind == "required" else ~F.col(r.column).isin(*r.codes), F.struct(
            F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule"), F.col(r.column).cast("string").alias("value"))) for r in mine if r.kind != "reference"]
        links = [F.when(F.col(r.column).isNotNull(), F.struct(
            F.lit(r.column).alias("column_name"), F.lit(r.parent).alias("parent"), F.col(r.column).alias("key"))) for r in mine if r.kind == "reference"]
        own += [_findings(rows, table, checks)] if checks else []
        references += [(rows, table, links)] if links else []

    parents = sorted({r.parent for r in rules if r.kind == "reference"})
    keys = [src.raw(p).select(F.lit(p).alias("parent"), F.col(SCHEMAS[p].names[0]).alias("key")) for p in parents]
    if references:
        # The keys that are missing are found among the distinct ones, so a value that very many rows share costs nothing.
        linked = reduce(DataFrame.unionByName, [rows.select(F.explode(F.array_compact(F.array(*links))).alias("f")) for rows, _, links in references])
        missing = linked.select("f.parent", "f.key").distinct().join(reduce(DataFrame.unionByName, keys), ["parent", "key"], "left_anti")
        broken = reduce(DataFrame.unionByName, [_findings(rows, table, links) for rows, table, links in references]).join(missing, ["parent", "key"])
        own.append(broken.select("table_name", "row_id", "column_name", F.lit("reference").alias("rule"), F.col("key").cast("string").alias("value")))
    if not own:
        return src.spark.createDataFrame([], "table_name string, row_id bigint, column_name string, rule string, value string")
    return reduce(DataFrame.unionByName, own)
