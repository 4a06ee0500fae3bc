"""Attainment, roles and report styling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldreport.functions.text import strip_space

# Rank of each role in the hierarchy, highest first wins a duplicate employee key.
ROLE_RANK = {"sm": 4, "rbm": 3, "abm": 2, "mr": 1}
MANAGER_ROLES = ("abm", "rbm", "sm")

# Report line fill colours by role (RGB hex) and the header fill.
HEADER_FILL = "9DC3E6"
ROLE_FILL = {"abm": "FFF7CE", "rbm": "F8CBAD", "sm": "E4DFEC"}
DEFAULT_FILL = "FFFFFF"


def execution_percent(total: Column, expected: Column) -> Column:
    """total / expected * 100 in double precision, rounded half to even; 0 when expected is 0."""
    ratio = total.cast("double") / expected.cast("double") * F.lit(100.0)
    return (F.when(F.coalesce(expected, F.lit(0)) != 0, F.bround(ratio, 0))
            .otherwise(F.lit(0.0)).cast("int"))


def roll_role(designation: Column) -> Column:
    """Role used for roll-ups: the lower-cased designation when it is a manager role, else mr.

    Designations are lower-cased without trimming, so "MR " or "ABM " with a blank and
    other titles or null all become mr.
    """
    d = F.lower(designation)
    return F.when(d.isin(*MANAGER_ROLES), d).otherwise(F.lit("mr"))


def role_rank(role: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, rank in ROLE_RANK.items():
        expr = F.when(role == name, F.lit(rank)).otherwise(expr)
    return expr


def row_fill(designation: Column) -> Column:
    d = F.lower(strip_space(designation))
    expr = F.lit(DEFAULT_FILL)
    for role, fill in ROLE_FILL.items():
        expr = F.when(d == role, F.lit(fill)).otherwise(expr)
    return expr


def row_bold(designation: Column) -> Column:
    return F.coalesce(F.lower(strip_space(designation)).isin(*MANAGER_ROLES), F.lit(False))
