"""Display labels for codes, amounts and sizes in reports."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment method names by code. Unmapped and null codes fall back to OTHER_PAYMENT.
PAYMENT_METHODS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
OTHER_PAYMENT = "Other"

# Inclusive lower bounds of the total amount bands, in dollars.
FARE_BAND_EDGES = (0, 5, 10, 15, 20, 30, 50, 100)
FARE_BAND_LABELS = (
    *(f"{low}-{high}" for low, high in pairwise(FARE_BAND_EDGES)),
    f"{FARE_BAND_EDGES[-1]}+",
)

# Binary size units, in increasing powers of 1024.
SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def payment_method() -> Column:
    """Map a trip's payment code to its display name."""
    cases = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in PAYMENT_METHODS.items()
    )
    return F.expr(f"CASE payment_type {cases} ELSE '{OTHER_PAYMENT}' END")


def fare_band() -> Column:
    """Return a trip's 1-based fare band: the number of lower bounds at or below its total amount."""
    return F.expr(
        " + ".join(f"CAST(total_amount >= {edge} AS INT)" for edge in FARE_BAND_EDGES)
    )


def fare_band_label(band: Column) -> Column:
    """Return the label for a fare band, such as '10-15'."""
    return F.element_at(F.lit(list(FARE_BAND_LABELS)), band)


def format_bytes(size: Column) -> Column:
    """Format a byte count in the largest unit that gives a value of at least 1, such as '1.50 KiB'."""
    text = F.format_string(f"%.2f {SIZE_UNITS[0]}", size.cast("double"))
    for power, unit in enumerate(SIZE_UNITS[1:], start=1):
        text = F.when(
            size >= 1024**power, F.format_string(f"%.2f {unit}", size / 1024**power)
        ).otherwise(text)
    return text
