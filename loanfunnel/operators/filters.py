"""Row filters of the funnels.

Each keeps SQL's three-valued logic explicit: which rules drop a null and
which keep it is part of who is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfunnel.config import UNKNOWN_LOAN
from loanfunnel.functions.columns import in_codes, norm_code


def known_loans(fact: DataFrame) -> DataFrame:
    """Events of known loans.

    The unknown loan holds about a tenth of all events and matches no numbered loan;
    dropped here, it never reaches a shuffle by loan.
    """
    return fact.where(F.col("loan_sk") != UNKNOWN_LOAN)


def first_occurrence(df: DataFrame, rank_col: str = "group_rank") -> DataFrame:
    """Keep the stored first occurrence (rank 1); a null rank is dropped, ranks are never recomputed."""
    return df.where(F.col(rank_col) == 1)


def in_date_window(df: DataFrame, key: str, start: int, end: int) -> DataFrame:
    """Inclusive day-key window; filters the stored key so it reaches the Parquet scan."""
    return df.where(F.col(key).between(start, end))


def channel_is(col: str, name: str, case_sensitive: bool = False) -> Column:
    """Channel equality on normalised names; a null name fails."""
    target = name.rstrip(" ") if case_sensitive else name.rstrip(" ").upper()
    return norm_code(col, case_sensitive) == F.lit(target)


def not_value(col: str, value) -> Column:
    """Inequality that drops nulls."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(value))


def flag_off_or_missing(col: str) -> Column:
    """Keeps 0 or null, so a missing outer-joined row passes."""
    return F.coalesce(F.col(col), F.lit(0)) == 0


def code_not_excluded(col: str, codes: list[str], case_sensitive: bool = False) -> Column:
    """A present code outside the exclusion list; a null code fails."""
    if not codes:
        return F.col(col).isNotNull()
    return F.col(col).isNotNull() & ~in_codes(col, codes, case_sensitive)
