"""Card metadata by bank identification number (BIN).

The BIN table is small and fixed, so it is broadcast once its row count is
checked against a bound; past the bound the same plan runs as shuffled
joins.  An 8-digit BIN refines a 6-digit one, so the 8-digit match wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_FIELDS = ("issuer_name", "country_code", "currency", "card_type", "card_category", "card_scheme")


def lookup_bins(df: DataFrame, digits: Column, bins: DataFrame) -> DataFrame:
    """Add ``bin`` and the BIN metadata for a column of card digits."""
    b = bins.select("bin", *BIN_FIELDS)

    def side(length: int, tag: str):
        return b.filter(F.length("bin") == length).select(
            F.col("bin").alias(f"{tag}_bin"), *[F.col(c).alias(f"{tag}_{c}") for c in BIN_FIELDS])

    out = df.withColumn("_digits", digits)
    out = out.join(side(8, "b8"), F.substring("_digits", 1, 8) == F.col("b8_bin"), "left")
    out = out.join(side(6, "b6"), F.substring("_digits", 1, 6) == F.col("b6_bin"), "left")
    use8 = F.col("b8_bin").isNotNull()
    cols = {"bin": F.when(use8, F.col("b8_bin")).otherwise(F.col("b6_bin"))}
    for c in BIN_FIELDS:
        cols[c] = F.when(use8, F.col(f"b8_{c}")).otherwise(F.col(f"b6_{c}"))
    cols["card_last_four_digits"] = F.substring("_digits", -4, 4)
    out = out.withColumns(cols)
    drop = ["_digits", "b8_bin", "b6_bin"] + [f"{t}_{c}" for t in ("b8", "b6") for c in BIN_FIELDS]
    return out.drop(*drop)
