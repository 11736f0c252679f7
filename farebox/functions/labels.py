"""Payment method names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes of the trip records and their method names.
PAYMENT_NAMES = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute", 5: "Unknown"}


def payment_name(code: Column | str) -> Column:
    """Method name of a payment code; null for any other code or null."""
    c = F.col(code) if isinstance(code, str) else code
    lookup = F.create_map(*[x for k, v in PAYMENT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, c)
