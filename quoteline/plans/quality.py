"""Data-quality report over the source extracts.

Four kinds of check, in one (check, target, violations) table that keeps only
failing ones:

* ``null_key``: rows whose key (first column) is NULL;
* ``repeated_key``: rows beyond the first per key, after exact repeats are dropped;
* ``orphan``: distinct child rows whose reference points at no parent row;
* ``unknown_code``: non-NULL code values outside the known set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.sources.tables import Sources

KEYED_TABLES = {
    "counsel_application": "counsel_id",
    "counsel_status_log": "log_id",
    "counsel_vehicle": "counsel_vehicle_id",
    "customers": "customer_id",
    "users": "id",
    "manager": "id",
    "ad_point_transactions": "id",
    "comparison_request": "request_id",
    "comparison_request_vehicle": "request_vehicle_id",
    "comparison_estimate": "estimate_id",
}

# (child table, column, parent table, parent key)
REFERENCES = (
    ("counsel_application", "customer_id", "customers", "customer_id"),
    ("counsel_application", "user_id", "users", "id"),
    ("counsel_application", "counsel_manager_id", "manager", "id"),
    ("counsel_vehicle", "counsel_id", "counsel_application", "counsel_id"),
    ("counsel_status_log", "counsel_id", "counsel_application", "counsel_id"),
    ("comparison_request", "counsel_id", "counsel_application", "counsel_id"),
    ("ad_point_transactions", "user_id", "users", "id"),
    ("comparison_request_vehicle", "request_id", "comparison_request", "request_id"),
    ("comparison_estimate", "request_vehicle_id", "comparison_request_vehicle", "request_vehicle_id"),
)

# Known code sets: (table, column) -> values.
KNOWN_CODES = {
    ("counsel_application", "counsel_status"): (
        "CONSULTING", "QUOTE_SENT", "ACCUMULATE_PENDING", "JOIN_COMPLETED", "JOIN_CANCELLED", "CLOSED",
    ),
    ("users", "business_card_status"): ("APPROVED", "REJECTED", "PENDING", "RE_SUBMITTED"),
    ("ad_point_transactions", "type"): ("ACCUMULATE", "WITHDRAW"),
    ("ad_point_transactions", "status"): ("COMPLETED", "PENDING", "REJECTED"),
    ("ad_point_transactions", "source"): ("SYSTEM", "EVENT"),
}


# Every check by the keys that it is about and a place among the checks on these. OWN counts the rows of the table itself.
# Rows without key and unknown codes have no other table to meet, so they are about nothing else.
OWN = 0
CHECKS = {(table, OWN): ("repeated_key", table) for table in KEYED_TABLES}
for _child, _column, _parent, _key in REFERENCES:
    _place = 1 + sum(about == _parent and place != OWN for about, place in CHECKS)
    CHECKS[_parent, _place] = ("orphan", f"{_child}.{_column}->{_parent}.{_key}")
CHECKS |= {(f"{table} without key", 1): ("null_key", table) for table in KEYED_TABLES}
CHECKS |= {(f"{table}.{column}", 1): ("unknown_code", f"{table}.{column}") for table, column in KNOWN_CODES}

ABOUT = {about: number for number, about in enumerate(dict.fromkeys(about for about, _ in CHECKS))}
PLACES = 1 + max(place for _, place in CHECKS)
_AT = {check: at for at, check in CHECKS.items()}


def _notes(src: Sources, table: str) -> DataFrame:
    """What the distinct rows of ``table`` say: (``about``, ``key``, ``place``, ``n``).

    Every row notes its own key, the keys that it refers to, and codes that are
    unknown. Rows are told apart by a hash and checks by numbers, so nothing
    longer than a number is shuffled or kept in an aggregate.
    """
    rows, own = src.raw(table), F.col("own")
    links = {f"link_{n}": link for n, link in enumerate(link for link in REFERENCES if link[0] == table)}
    codes = {f"code_{n}": (column, values) for n, (column, values) in enumerate((c, v) for (name, c), v in KNOWN_CODES.items() if name == table)}
    distinct = rows.select(
        F.col(KEYED_TABLES[table]).cast("bigint").alias("own"), *[F.col(link[1]).cast("bigint").alias(name) for name, link in links.items()],
        *[F.coalesce(~F.col(c).isin(*values), F.lit(False)).alias(name) for name, (c, values) in codes.items()],
        F.xxhash64(*rows.columns).alias("row"))
    distinct = distinct.groupBy(*distinct.columns).agg(F.count("*").alias("copies"))

    def note(check: str, target: str, where, key=None, n=None):
        about, place = _AT[check, target]
        return F.when(where, F.struct(F.lit(ABOUT[about]).alias("about"), (F.lit(None) if key is None else key).cast("bigint").alias("key"),
                                      F.lit(place).alias("place"), (F.lit(1) if n is None else n).cast("bigint").alias("n")))

    notes = [note("repeated_key", table, own.isNotNull(), own), note("null_key", table, own.isNull(), n=F.col("copies"))]
    notes += [note("orphan", f"{table}.{c}->{parent}.{key}", F.col(name).isNotNull(), F.col(name)) for name, (_, c, parent, key) in links.items()]
    notes += [note("unknown_code", f"{table}.{c}", F.col(name)) for name, (c, _) in codes.items()]
    return distinct.select(F.explode(F.array_compact(F.array(*notes))).alias("note")).select("note.*")


def integrity_report(src: Sources) -> DataFrame:
    """(``check``, ``target``, ``violations``) for every check that fails.

    Each extract is de-duplicated once. What all of them note about a key then
    meets in one aggregate of a few sums: a key noted by its own table is known,
    and references to any other are orphans.
    """
    notes = reduce(DataFrame.unionByName, [_notes(src, table) for table in KEYED_TABLES])
    per_key = notes.groupBy("about", "key").agg(*[F.sum(F.when(F.col("place") == k, F.col("n"))).alias(f"n{k}") for k in range(PLACES)])
    unknown = F.col(f"n{OWN}").isNull()
    totals = per_key.groupBy("about").agg(
        *[F.sum(F.col(f"n{k}") - 1 if k == OWN else F.when(unknown, F.col(f"n{k}"))).alias(f"n{k}") for k in range(PLACES)])
    found = totals.select("about", F.posexplode(F.array(*[f"n{k}" for k in range(PLACES)])).alias("place", "violations")).where("violations > 0")
    names = F.create_map(*[x for (about, place), (check, target) in CHECKS.items() for x in (
        F.lit(ABOUT[about] * PLACES + place), F.struct(F.lit(check).alias("check"), F.lit(target).alias("target")))])
    return found.select(names[F.col("about") * PLACES + F.col("place")].alias("name"), "violations").select("name.*", "violations")
