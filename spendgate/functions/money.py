"""Dollar arithmetic: exact decimals, half-up rounding to cents."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendgate.schemas import COST

UNIT_PRICE = Decimal("0.07")
"""Dollars per billing unit."""


def unit_price_col() -> Column:
    return F.lit(UNIT_PRICE).cast("decimal(3,2)")


def group_cost(in_tokens: Column, out_tokens: Column, in_rate: Column, out_rate: Column,
               unit_price: Column | None = None) -> Column:
    """Cost of one requester-endpoint group in one window, rounded to cents.

    ``(in x in_rate + out x out_rate) x unit_price`` in exact decimals,
    rounded half-up.  It is 0 when either token sum is NULL or the endpoint
    has no price, so a group's whole cost vanishes with one NULL side.
    Rounding happens here, per group, before any summing.
    """
    unit = unit_price if unit_price is not None else unit_price_col()
    raw = (in_tokens.cast("decimal(20,0)") * in_rate
           + out_tokens.cast("decimal(20,0)") * out_rate) * unit
    return F.coalesce(F.round(raw, 2), F.lit(0)).cast(COST)


def request_cost() -> Column:
    """Exact cost of single requests joined to the price list; NULL tokens and unpriced endpoints cost nothing."""
    part = lambda tokens, rate: F.coalesce(F.col(tokens), F.lit(0)).cast("decimal(20,0)") * F.col(rate)
    cost = (part("input_tokens", "input_rate") + part("output_tokens", "output_rate")) * unit_price_col()
    return F.coalesce(cost, F.lit(0))
