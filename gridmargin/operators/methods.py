"""Per (bidding zone, MTU) scoring methods.

Each method reduces constraint rows to one score per zone and MTU, in the
common shape ``dateTimeUtc, biddingZoneFrom, [cnecName,] worst_cnec, ratio``
so any of them can feed the same reports.

Each method is a ``groupBy`` aggregation on (zone, MTU), after one on
(zone, MTU, name) where distinct names are counted, with map-side partial
aggregation, so the shuffle carries at most one partial result per group and
map task, however many contingencies a hot constraint has.  The
worst-constraint pick is ``min(struct(ratio, tie-breakers, name))`` rather than
a window, so no group is ever sorted in one task.  ``all_method_scores``
computes every method in the same two aggregations for comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.columns import (
    nan_to_null,
    null_as_zero,
    require_columns,
    safe_divide,
    trim_zone,
    zone_list,
)
from gridmargin.operators.scope import DEFAULT_THRESHOLD, DEFAULT_ZONES, compliance_flag, zone_in


def worst_constraint_scores(rows: DataFrame, zones=None, tie_breakers: Sequence[str] = ("id",),
                            carry: Sequence[str] = (), trim: bool = True,
                            datetime_col: str = "dateTimeUtc", zone_col: str = "biddingZoneFrom",
                            cnec_col: str = "cnecName", ratio_col: str = "ratio") -> DataFrame:
    """ACER method: the worst (lowest-ratio) constraint of each zone and MTU.

    The zone is trimmed of Unicode white space (case kept) unless ``trim`` is
    false; an empty or NULL zone drops the row, as do a NULL MTU, name or
    ratio.  ``zones`` (list or comma string) restricts the zones; ``None``
    keeps all.  Ties on the ratio go to the smallest ``tie_breakers`` values
    in order, then the name.  ``carry`` columns of the winning row are kept.
    """
    require_columns(rows, [datetime_col, zone_col, cnec_col, ratio_col, *tie_breakers, *carry])
    zone = trim_zone(zone_col) if trim else F.col(zone_col)
    base = (datetime_col, zone_col, cnec_col, ratio_col)
    extra = [c for c in dict.fromkeys([*tie_breakers, *carry]) if c not in base]
    prepared = rows.select(
        F.col(datetime_col).alias(datetime_col),
        zone.alias(zone_col),
        F.col(cnec_col).alias(cnec_col),
        nan_to_null(ratio_col).alias(ratio_col),
        *[F.col(c) for c in extra],
    )
    wanted = zone_list(zones)
    cond = (
        F.col(datetime_col).isNotNull() & F.col(zone_col).isNotNull()
        & F.col(cnec_col).isNotNull() & F.col(ratio_col).isNotNull()
    )
    if wanted is not None:
        cond = cond & F.col(zone_col).isin(wanted)
    order = [ratio_col, *[c for c in tie_breakers if c != cnec_col], cnec_col]
    payload = [*order, *[c for c in carry if c not in order]]
    best = (
        prepared.where(cond)
        .groupBy(zone_col, datetime_col)
        .agg(F.min(F.struct(*payload)).alias("_w"))
    )
    return best.select(
        datetime_col,
        zone_col,
        F.col(f"_w.{cnec_col}").alias(cnec_col),
        F.col(f"_w.{cnec_col}").alias("worst_cnec"),
        F.col(f"_w.{ratio_col}").alias(ratio_col),
        *[F.col(f"_w.{c}").alias(c) for c in carry],
    )


def cnec_hours_scores(rows: DataFrame, zones=DEFAULT_ZONES, threshold: float = DEFAULT_THRESHOLD,
                      keys: Sequence[str] = (), datetime_col: str = "dateTimeUtc",
                      zone_col: str = "biddingZoneFrom", cnec_col: str = "cnecName",
                      ratio_col: str = "ratio") -> DataFrame:
    """Constraint-hours method: ``(distinct names - non-compliant rows) / distinct names``.

    Zones match exactly, without trimming.  Rows missing the MTU, zone, name
    or ratio are dropped.  Repeated rows count twice as non-compliant but
    once as a name, so the share can be negative; that is the method's
    definition and is kept.  ``keys`` adds leading grouping columns (for
    example a scenario).  ``worst_cnec`` is always NULL.
    """
    require_columns(rows, [datetime_col, zone_col, cnec_col, ratio_col, *keys])
    ratio = nan_to_null(ratio_col)
    valid = rows.where(
        zone_in(F.col(zone_col), zones)
        & F.col(datetime_col).isNotNull() & F.col(cnec_col).isNotNull() & ratio.isNotNull()
    )
    group = [*keys, zone_col, datetime_col]
    per_name = valid.groupBy(*group, cnec_col).agg(
        F.count_if(~compliance_flag(ratio, threshold)).alias("_bad")
    )
    per_mtu = per_name.groupBy(*group).agg(
        F.count("*").alias("_n"), F.sum("_bad").alias("_bad")
    )
    return per_mtu.select(
        *keys,
        datetime_col,
        zone_col,
        F.lit(None).cast("string").alias("worst_cnec"),
        ((F.col("_n") - F.col("_bad")) / F.col("_n")).cast("double").alias("ratio"),
    )


def market_weighted_scores(rows: DataFrame, zones=DEFAULT_ZONES,
                           threshold: float = DEFAULT_THRESHOLD,
                           datetime_col: str = "dateTimeUtc", zone_col: str = "biddingZoneFrom",
                           cnec_col: str = "cnecName", ratio_col: str = "ratio") -> DataFrame:
    """Market-weighted method: compliant capacity over all offered capacity.

    Weight is ``ram + aac`` (NULL or NaN as 0).  ``ratio = c / (c + u)`` with
    no clamping; a zero total gives NULL when ``c = 0`` and a signed infinity
    otherwise.  ``worst_cnec`` is always NULL.
    """
    require_columns(rows, [datetime_col, zone_col, cnec_col, ratio_col, "ram", "aac"])
    ratio = nan_to_null(ratio_col)
    valid = rows.where(
        zone_in(F.col(zone_col), zones)
        & F.col(datetime_col).isNotNull() & F.col(cnec_col).isNotNull() & ratio.isNotNull()
    )
    weight = null_as_zero("ram") + null_as_zero("aac")
    ok = compliance_flag(ratio, threshold)
    sums = valid.groupBy(zone_col, datetime_col).agg(
        F.sum(F.when(ok, weight).otherwise(F.lit(0.0))).alias("_c"),
        F.sum(F.when(ok, F.lit(0.0)).otherwise(weight)).alias("_u"),
    )
    return sums.select(
        datetime_col,
        zone_col,
        F.lit(None).cast("string").alias("worst_cnec"),
        safe_divide(F.col("_c"), F.col("_c") + F.col("_u")).alias("ratio"),
    )


def all_method_scores(scoped: DataFrame, zones=DEFAULT_ZONES, threshold: float = DEFAULT_THRESHOLD,
                      datetime_col: str = "dateTimeUtc", zone_col: str = "biddingZoneFrom",
                      cnec_col: str = "cnecName", ratio_col: str = "ratio") -> DataFrame:
    """Every method's score per (zone, MTU) from one scan and two aggregations.

    Equal, method by method, to running the methods one at a time:
    ``acer`` (trimmed zone, ties by id), ``cnec_hours``, ``market_weighted``,
    ``shadow_acer`` and ``shadow_cnec_hours`` (exact zone), and
    ``non_redundant_acer``, the worst constraint over non-redundant rows that
    the price-convergence method starts from.  A method without a score at a
    (zone, MTU) gives NULL there; ``acer_cnec`` and ``shadow_acer_cnec`` name
    the worst constraints.

    The first aggregation is per (zone as published, MTU, constraint name),
    which is what the constraint-hours count needs; the second folds names
    into (trimmed zone, MTU).  Rows whose published zone is padded count only
    for the methods that trim.
    """
    wanted = list(zone_list(zones))
    ratio = nan_to_null(ratio_col)
    price = null_as_zero("shadowPrice")
    rows = scoped.where(F.col(datetime_col).isNotNull() & F.col(cnec_col).isNotNull()).select(
        F.col(datetime_col).alias("_mtu"),
        F.col(zone_col).alias("_raw"),
        trim_zone(zone_col).alias("_zone"),
        F.col(cnec_col).alias("_name"),
        "id",
        ratio.alias("_r"),
        F.coalesce(F.col("nonRedundant"), F.lit(False)).alias("_nr"),
        (null_as_zero("ram") + null_as_zero("aac")).alias("_w"),
        F.when(price > 0, ratio).otherwise(F.lit(1.0)).alias("_adj"),
    ).where(F.col("_zone").isin(wanted))
    r, adj = F.col("_r"), F.col("_adj")
    valid, ok = r.isNotNull(), compliance_flag(r, threshold)
    per_name = rows.groupBy("_zone", "_raw", "_mtu", "_name").agg(
        F.min(F.when(valid, F.struct(r.alias("r"), F.col("id")))).alias("_a"),
        F.min(F.when(valid & F.col("_nr"), F.struct(r.alias("r"), F.col("id")))).alias("_p"),
        F.bool_or(valid).alias("_valid"),
        F.count_if(valid & ~ok).alias("_bad"),
        F.sum(F.when(valid & ok, F.col("_w")).otherwise(F.lit(0.0))).alias("_c"),
        F.sum(F.when(valid & ~ok, F.col("_w")).otherwise(F.lit(0.0))).alias("_u"),
        F.min(adj).alias("_s"),
        F.count_if(adj.isNotNull() & ~compliance_flag(adj, threshold)).alias("_sbad"),
    )
    exact = F.col("_raw") == F.col("_zone")
    n_valid = F.count_if(exact & F.col("_valid"))
    n_shadow = F.count_if(exact & F.col("_s").isNotNull())
    bad = F.sum(F.when(exact & F.col("_valid"), F.col("_bad")).otherwise(F.lit(0)))
    sbad = F.sum(F.when(exact, F.col("_sbad")).otherwise(F.lit(0)))
    c = F.sum(F.when(exact & F.col("_valid"), F.col("_c")).otherwise(F.lit(0.0)))
    u = F.sum(F.when(exact & F.col("_valid"), F.col("_u")).otherwise(F.lit(0.0)))
    per_mtu = per_name.groupBy("_zone", "_mtu").agg(
        F.min(F.when(F.col("_a").isNotNull(),
                     F.struct(F.col("_a.r").alias("r"), F.col("_a.id").alias("id"), F.col("_name").alias("n")))
              ).alias("_acer"),
        F.min(F.when(F.col("_p").isNotNull(),
                     F.struct(F.col("_p.r").alias("r"), F.col("_p.id").alias("id"), F.col("_name").alias("n")))
              ).alias("_pc"),
        F.min(F.when(exact & F.col("_s").isNotNull(),
                     F.struct(F.col("_s").alias("r"), F.col("_name").alias("n")))).alias("_sacer"),
        n_valid.alias("_n"), bad.alias("_nbad"), c.alias("_cw"), u.alias("_uw"),
        n_shadow.alias("_ns"), sbad.alias("_nsbad"),
    )
    def share(n, k):
        return F.when(F.col(n) > 0, ((F.col(n) - F.col(k)) / F.col(n)).cast("double"))

    return per_mtu.select(
        F.col("_mtu").alias(datetime_col),
        F.col("_zone").alias(zone_col),
        F.col("_acer.r").alias("acer"),
        F.col("_acer.n").alias("acer_cnec"),
        share("_n", "_nbad").alias("cnec_hours"),
        F.when(F.col("_n") > 0, safe_divide(F.col("_cw"), F.col("_cw") + F.col("_uw"))).alias("market_weighted"),
        F.col("_sacer.r").alias("shadow_acer"),
        F.col("_sacer.n").alias("shadow_acer_cnec"),
        share("_ns", "_nsbad").alias("shadow_cnec_hours"),
        F.col("_pc.r").alias("non_redundant_acer"),
    )
