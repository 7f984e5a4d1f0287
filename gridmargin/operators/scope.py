"""Row-level steps on the flow-based domain: scope, ratio, flags and weights.

These are narrow transformations (no shuffle).  The scope filter compares
raw columns so Spark can push it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.columns import (
    margin_ratio,
    nan_to_null,
    null_as_zero,
    require_columns,
    zone_list,
)

STUDY_TSO = "DK_TSO"
STUDY_CNEC_TYPE = "BRANCH"
DEFAULT_ZONES = ("DK1", "DK2")
DEFAULT_THRESHOLD = 0.7


def in_study_scope(tso: str = STUDY_TSO, cnec_type: str = STUDY_CNEC_TYPE) -> Column:
    """Whether a domain row is a branch constraint of the study operator with a usable ``fmax``."""
    return ((F.col("tso") == F.lit(tso)) & (F.col("cnecType") == F.lit(cnec_type))
            & ~F.col("fmax").eqNullSafe(F.lit(0.0)))


def study_scope(domain: DataFrame, tso: str = STUDY_TSO, cnec_type: str = STUDY_CNEC_TYPE,
                ratio_col: str = "ratio") -> DataFrame:
    """Keep the study operator's branch constraints with a usable ``fmax`` and add the ratio.

    ``tso`` and ``cnecType`` must match exactly.  A row with ``fmax = 0`` is
    dropped; a NULL or NaN ``fmax`` passes (its ratio is NULL).  Repeated rows
    are kept.  ``ratio = (ram + aac) / fmax`` with NaN as NULL.
    """
    require_columns(domain, ["tso", "cnecType", "fmax", "ram", "aac"], "domain")
    return domain.where(in_study_scope(tso, cnec_type)).withColumn(ratio_col, margin_ratio("ram", "aac", "fmax"))


def non_redundant(rows: DataFrame) -> DataFrame:
    """Keep rows flagged non-redundant; false and NULL are dropped."""
    require_columns(rows, ["nonRedundant"])
    return rows.where(F.col("nonRedundant"))


def zone_in(zone: Column, zones) -> Column:
    """Whether a zone is one of ``zones``: a list, a comma-separated string, or None for the default."""
    return zone.isin(zone_list(DEFAULT_ZONES if zones is None else zones))


def compliance_flag(ratio: str | Column = "ratio", threshold: float = DEFAULT_THRESHOLD) -> Column:
    """``ratio >= threshold`` as a raw double comparison; +inf passes, NULL and NaN are NULL."""
    return nan_to_null(ratio) >= F.lit(float(threshold))


def capacity_weights(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     ratio_col: str = "ratio") -> DataFrame:
    """Route each row's offered capacity ``ram + aac`` to a compliant or non-compliant weight.

    NULL or NaN operands count as 0.
    """
    weight = null_as_zero("ram") + null_as_zero("aac")
    compliant = compliance_flag(ratio_col, threshold)
    return rows.withColumns({
        "compliant": compliant,
        "weight": weight,
    }).withColumns({
        "weight_compliant": F.when(F.col("compliant"), F.col("weight")).otherwise(F.lit(0.0)),
        "weight_noncompliant": F.when(F.col("compliant"), F.lit(0.0)).otherwise(F.col("weight")),
    })


def shadow_price_adjust(rows: DataFrame, zones=DEFAULT_ZONES, ratio_col: str = "ratio",
                        zone_col: str = "biddingZoneFrom", datetime_col: str = "dateTimeUtc",
                        cnec_col: str = "cnecName", shadow_col: str = "shadowPrice") -> DataFrame:
    """Forgive constraints that did not bind the market.

    Zones match exactly.  Rows missing the MTU, zone or name are dropped, but
    not rows missing a ratio.  A NULL or NaN shadow price becomes 0; the ratio
    is kept where the shadow price is positive and set to 1.0 otherwise.
    """
    require_columns(rows, [datetime_col, zone_col, cnec_col, shadow_col, ratio_col])
    kept = rows.where(
        zone_in(F.col(zone_col), zones)
        & F.col(datetime_col).isNotNull()
        & F.col(cnec_col).isNotNull()
    )
    price = null_as_zero(shadow_col)
    return kept.select(
        datetime_col,
        zone_col,
        cnec_col,
        F.lit(None).cast("string").alias("worst_cnec"),
        F.when(price > 0, nan_to_null(ratio_col)).otherwise(F.lit(1.0)).alias(ratio_col),
        price.alias(shadow_col),
    )
