"""Names of meter providers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schema import UNKNOWN_VENDOR, VENDOR_NAMES


def vendor_name(vendor_id: str | Column = "VendorID", names: dict[int, str] | None = None) -> Column:
    """Provider name of a vendor code; every other code, NULL included, is 'Unknown'."""
    c = F.col(vendor_id) if isinstance(vendor_id, str) else vendor_id
    expr = None
    for code, name in (names or VENDOR_NAMES).items():
        expr = (F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name)))
    return F.lit(UNKNOWN_VENDOR) if expr is None else expr.otherwise(F.lit(UNKNOWN_VENDOR))
