"""Masking of personal data, keyed tokens for it, and normalisation of phone numbers.

Masking replaces every character with ``*``. A value that is made of stars
already becomes a single one, so a masked value never contains an original of
two or more characters. Results are cut to 40 characters; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteline.functions.predicates import col_of

MASK_CHAR = "*"
MASK_MAX_LEN = 40


def mask_text(value: str | Column) -> Column:
    c = col_of(value)
    stars = F.repeat(F.lit(MASK_CHAR), F.least(F.length(c), F.lit(MASK_MAX_LEN)))
    return F.when(c.rlike(r"^\*+$"), F.lit(MASK_CHAR)).when(c.isNotNull(), stars)


def normalize_phone(value: str | Column) -> Column:
    """Digits only, a leading '8210' (country code) becomes '010'; empty -> NULL."""
    digits = F.regexp_replace(col_of(value), r"[^0-9]", "")
    local = F.when(digits.startswith("8210"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))).otherwise(digits)
    return F.when(local != "", local)


# Written instead of the sixteen hexadecimal digits; none is a letter or digit, or starts a spreadsheet formula.
TOKEN_SYMBOLS = "!#$%&*/:;?^_|~<>"

# How values are written the same way before they get a token, so that equal ones stay equal.
SAME_FORM = {
    "name": F.trim,
    "phone": normalize_phone,
    "plate": lambda c: F.regexp_replace(c, r"\s", ""),
    "vin": lambda c: F.upper(F.trim(c)),
    "email": lambda c: F.lower(F.trim(c)),
}


def token(value: str | Column, kind: str, key: str) -> Column:
    """A token of 32 symbols that depends on ``key`` and the value; NULL stays NULL.

    Equal values of one kind get equal tokens in every table, so they can still
    be joined and counted. Without the key, a guessed value can't be checked.
    """
    c = col_of(value)
    form = F.coalesce(SAME_FORM[kind](c), c)
    inner = F.sha2(F.concat(F.lit(f"{key}|{kind}|"), form).cast("binary"), 256)
    digest = F.sha2(F.concat(F.lit(f"{key}|"), inner).cast("binary"), 256)
    return F.translate(F.substring(digest, 1, 32), "0123456789abcdef", TOKEN_SYMBOLS)
