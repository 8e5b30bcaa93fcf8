"""Codes, flags and keys: dotted account codes, document numbers, numbered labels, 0/1 flags
and the contractor-payment key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCOUNT_LEVELS = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def account_level(code, level: int) -> Column:
    """Level ``level`` (1-based) of a dotted account code as int; NULL when missing or empty.

    ``2.01`` has levels 2 and 1; ``2..4`` has level 2 empty. Text that is not a number is a
    cast error, as it is in the source database.
    """
    part = F.split_part(_col(code), F.lit("."), F.lit(level))
    return F.nullif(part, F.lit("")).cast("int")


def account_levels(code, prefix: str = "conta_nivel_", levels: int = ACCOUNT_LEVELS) -> list[Column]:
    return [account_level(code, i).alias(f"{prefix}{i}") for i in range(1, levels + 1)]


def document_number(c, strip: str, to_type: str) -> Column:
    """Remove punctuation characters, turn an empty result into NULL, cast to a number.

    Postal codes strip ``-`` and cast to int; tax ids strip ``-``, ``/`` and ``.`` and cast to
    bigint. Leading zeros drop with the cast.
    """
    cleaned = F.translate(_col(c), strip, "")
    return F.nullif(cleaned, F.lit("")).cast(to_type)


def numbered_label_id(label) -> Column:
    """The number before the first ``.`` of a label like ``3. Fiscal`` (whole text without a dot),
    as smallint. A prefix that is not a number is a cast error."""
    return F.split_part(_col(label), F.lit("."), F.lit(1)).cast("smallint")


def numbered_label_text(label) -> Column:
    """The trimmed text after the first ``.`` of a label (the whole trimmed text without a dot)."""
    label = _col(label)
    return F.trim(F.substr(label, F.instr(label, ".") + F.lit(1)))


def boolean_flag(c) -> Column:
    """TRUE gives 1; FALSE and NULL give 0."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0))


def payment_key(compet, contractor, seq, separator: str = "") -> Column:
    """Contractor-payment key: month as yyyy-MM-dd, contractor and sequence joined with no
    separator by default, so (1, 23) and (12, 3) give the same key, as the billing rules count
    them. A ``separator`` keeps such pairs apart. NULL when any part is NULL."""
    parts = [F.date_format(_col(compet), "yyyy-MM-dd"), _col(contractor).cast("string"),
             _col(seq).cast("string")]
    if separator:
        parts = [parts[0], F.lit(separator), parts[1], F.lit(separator), parts[2]]
    return F.concat(*parts)
