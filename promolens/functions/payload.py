"""Typed fields of the event payload, a ``map<string,string>``.

Offer events name their offer under ``offer_id`` or ``offer id``; purchases
carry ``amount`` and completions ``reward``, all as text. These expressions
stay inside whole-stage codegen; no row-at-a-time Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFER_KEY_FIELDS = ("offer_id", "offer id")
MONEY = "decimal(18,2)"


def _entry(value: Column, key: str) -> Column:
    return F.try_element_at(value, F.lit(key))


def offer_key(value: Column) -> Column:
    """The payload's ``offer_id`` entry, else its ``offer id`` entry, else null."""
    return F.coalesce(*[_entry(value, k) for k in OFFER_KEY_FIELDS])


def offer_key_or(value: Column, token: str = "N/A") -> Column:
    """As :func:`offer_key`, with an absent or empty key replaced by ``token``."""
    key = offer_key(value)
    return F.when(key.isNull() | (key == ""), F.lit(token)).otherwise(key)


def amount(value: Column) -> Column:
    """The payload amount as money, null when absent or not a number."""
    return _entry(value, "amount").try_cast(MONEY)


def reward(value: Column) -> Column:
    """The payload reward as int, null when absent; text such as '5.0' is accepted."""
    return _entry(value, "reward").try_cast("double").try_cast("int")


def has_amount(value: Column) -> Column:
    return _entry(value, "amount").isNotNull()
