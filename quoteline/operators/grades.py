"""Member grades from dated rules.

A rule names a business type and maybe a sub-type, and the days on which it
holds. A rule for the member's sub-type beats one for the whole type; of
several such rules the one that came into force last wins. Each of the two
look-ups has one row for a key, so no member is repeated, however many rules
apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grades_on(rules: DataFrame, day) -> tuple[DataFrame, DataFrame]:
    """The grades of ``day``: by business type and sub-type, and by business type alone."""
    day = F.lit(day).cast("date")
    valid = rules.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))
    newest = F.max_by(F.struct("grade"), F.struct("valid_from", "grade_rule_id"))["grade"]
    special = valid.where(F.col("business_sub_type").isNotNull()).groupBy("business_type", "business_sub_type").agg(newest.alias("special_grade"), F.lit(True).alias("special"))
    general = valid.where(F.col("business_sub_type").isNull()).groupBy("business_type").agg(newest.alias("general_grade"))
    return special, general


def with_grade(members: DataFrame, rules: DataFrame, day) -> DataFrame:
    """``members`` (with ``business_type`` and ``business_sub_type``) and their ``grade`` on ``day``; NULL if no rule applies."""
    special, general = grades_on(rules, day)
    found = members.join(special, ["business_type", "business_sub_type"], "left").join(general, "business_type", "left")
    grade = F.when(F.col("special"), F.col("special_grade")).otherwise(F.col("general_grade"))
    return found.withColumn("grade", grade).drop("special", "special_grade", "general_grade")
