"""Parsing of the estimate text that maps insurer codes to yearly amounts.

The text is parsed into a VARIANT with ``try_parse_json`` (invalid JSON gives
NULL instead of failing the job), cast to a map of member name to VARIANT and
exploded. Only members whose JSON value is an integer number are amounts;
strings, fractions, NULLs, booleans and nested values are not. A repeated
member name keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteline.functions.predicates import col_of

# Session setting that lets repeated member names parse (the last one wins).
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parsed(text: str | Column) -> Column:
    """The text's one JSON value; NULL for invalid text, also if only what follows the value is wrong.

    The parser stops after the first value, so the text is read as the first
    of exactly two elements of a list.
    """
    c = col_of(text)
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"end"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == "end") & F.try_variant_get(pair, "$[2]", "string").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def is_json_object(text: str | Column) -> Column:
    """True when the text is a valid JSON object ('{}' included)."""
    return F.coalesce(F.schema_of_variant(parsed(text)).startswith("OBJECT<"), F.lit(False))


def explode_amounts(df: DataFrame, text_col: str = "insurer_amounts", keep: list[str] | None = None) -> DataFrame:
    """One row per (input row, insurer) with an integer amount.

    ``keep`` names the input columns carried to the output; the new columns
    are ``insurer`` and ``amount``.
    """
    keep = keep or []
    members = F.try_variant_get(parsed(text_col), "$", "map<string,variant>")
    exploded = df.select(*keep, F.explode(members).alias("insurer", "value"))
    return exploded.where(F.schema_of_variant("value") == "BIGINT").select(
        *keep, "insurer", F.try_variant_get("value", "$", "bigint").alias("amount")
    )
