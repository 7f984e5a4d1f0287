"""What the published constraints mean for trade between bidding zones.

An exchange between two zones loads each constraint by the difference of their
distribution factors.  From that follow the largest exchange the constraints
allow, the trade lost where they offered too little capacity, and the price
difference that binding constraints explain.

Each job reduces the current version of the domain to one row per MTU with
every pair of zones side by side, so constraint rows are never multiplied.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.functions.columns import margin_ratio, nan_to_null
from gridmargin.operators.prices import zone_price_maps
from gridmargin.operators.reports import month_of
from gridmargin.operators.scope import DEFAULT_THRESHOLD, in_study_scope
from gridmargin.plans.compliance import load_domain
from gridmargin.plans.domain import UPSERT_FLOW_DOMAIN_LATEST_SQL, latest_versions
from gridmargin.plans.prices import SPOT_PRICE_DEDUP_SQL, dedup_spot
from gridmargin.plans.profiles import QUARTER_HOUR_FROM
from gridmargin.session import fresh_table_path
from gridmargin.sources.files import write_table

# Zones with a distribution factor in the domain.
FACTOR_ZONES = ("DK1", "DK2", "SE4", "DE_LU")

# Borders whose price differences are explained.
SPREAD_BORDERS = (("DK1", "DK2"), ("DK2", "SE4"), ("DK1", "DE_LU"), ("DK2", "DE_LU"))

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_LATEST_SQL = f"SELECT *{UPSERT_FLOW_DOMAIN_LATEST_SQL[UPSERT_FLOW_DOMAIN_LATEST_SQL.index(' FROM ('):]}"

_DIRECTIONS_SQL = "(VALUES " + ", ".join(f"('{a}', '{b}')" for a, b in permutations(FACTOR_ZONES, 2)) + ")"


def _factor_sql(zone: str) -> str:
    return "CASE " + zone + " " + " ".join(f"WHEN '{z}' THEN ptdf_{z}" for z in FACTOR_ZONES) + " END"


_LIMITS_SQL = f"""
SELECT *, ram / d AS mw, greatest(ram, CASE WHEN tso = 'DK_TSO' AND cnecType = 'BRANCH' AND fmax <> 0
    AND NOT isnan(fmax) AND NOT isnan(aac) AND (ram + aac) / fmax < 0.7 THEN 0.7 * fmax - aac ELSE ram END) / d AS lifted
FROM (
  SELECT l.*, from_zone, to_zone, ({_factor_sql('from_zone')}) - ({_factor_sql('to_zone')}) AS d
  FROM ({_LATEST_SQL}) l, {_DIRECTIONS_SQL} z(from_zone, to_zone)
) x WHERE isfinite(ram) AND isfinite(d) AND d > 0
"""

MAX_BILATERAL_EXCHANGE_SQL = f"""
SELECT dateTimeUtc, from_zone, to_zone, min(mw) AS max_exchange_mw, arg_min(cnecName, (mw, id)) AS limiting_cnec
FROM ({_LIMITS_SQL}) l GROUP BY ALL
"""

TRADE_LOST_SQL = f"""
WITH p AS ({SPOT_PRICE_DEDUP_SQL}), m AS (
  SELECT dateTimeUtc AS mtu, from_zone, to_zone, greatest(min(lifted), 0) - greatest(min(mw), 0) AS lost,
    CASE WHEN dateTimeUtc < TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 1.0 ELSE 0.25 END AS hours
  FROM ({_LIMITS_SQL}) l GROUP BY ALL
)
SELECT CAST(date_trunc('month', m.mtu AT TIME ZONE 'UTC') AS DATE) AS month, from_zone, to_zone, count(*) AS mtus,
  count(*) FILTER (WHERE lost > 0) AS short_mtus, sum(lost * hours) AS lost_mwh,
  sum(lost * hours * coalesce(greatest(b.price - a.price, 0), 0)) AS lost_value_eur
FROM m LEFT JOIN p a ON a.mtu = m.mtu AND a.zone = from_zone LEFT JOIN p b ON b.mtu = m.mtu AND b.zone = to_zone
GROUP BY ALL
"""

PRICE_SPREAD_SQL = f"""
WITH p AS ({SPOT_PRICE_DEDUP_SQL}), l AS ({_LATEST_SQL}),
b(zone_a, zone_b) AS (VALUES {', '.join(f"('{a}', '{b}')" for a, b in SPREAD_BORDERS)}),
c AS (
  SELECT dateTimeUtc AS mtu, zone_a, zone_b, cnecName,
    sum(CASE WHEN shadowPrice > 0 AND isfinite(shadowPrice * (f - g)) THEN shadowPrice * (f - g) ELSE 0 END) AS s
  FROM (SELECT l.*, b.*, {_factor_sql('zone_a')} AS f, {_factor_sql('zone_b')} AS g FROM l, b) x GROUP BY ALL
), t AS (
  SELECT mtu, zone_a, zone_b, round(sum(s), 8) AS implied_spread,
    arg_min(cnecName, (-abs(round(s, 8)), cnecName)) FILTER (WHERE round(s, 8) <> 0) AS top_cnec,
    arg_min(round(s, 8), (-abs(round(s, 8)), cnecName)) FILTER (WHERE round(s, 8) <> 0) AS top_contribution
  FROM c GROUP BY ALL
)
SELECT t.mtu, zone_a, zone_b, round(pb.price - pa.price, 8) AS price_spread, implied_spread, top_cnec, top_contribution
FROM t JOIN p pa ON pa.mtu = t.mtu AND pa.zone = zone_a JOIN p pb ON pb.mtu = t.mtu AND pb.zone = zone_b
"""

# ---------------------------------------------------------------------------
# Operators.
# ---------------------------------------------------------------------------


def _factor(zone: str) -> Column:
    return nan_to_null(f"ptdf_{zone}")


def _limit(ram: Column, from_zone: str, to_zone: str) -> Column:
    """The exchange in MW that a constraint with this margin allows, NULL where it sets no limit."""
    load = _factor(from_zone) - _factor(to_zone)
    finite = (F.abs(ram) < float("inf")) & (F.abs(load) < float("inf"))
    return F.when((load > 0) & finite, ram / load)


def exchange_limits(latest: DataFrame, zones: Sequence[str] = FACTOR_ZONES) -> DataFrame:
    """Per MTU and direction between two zones, the lowest limit any constraint sets and its name.

    ``latest`` has one current row per constraint key.  Ties go to the
    smallest id.  A negative limit means that no exchange fits.
    """
    ways = list(permutations(zones, 2))
    ram = nan_to_null("ram")
    # Dealt out first: the least struct of a group needs sorted rows, and whole input files are too much to sort.
    found = latest.repartition("dateTimeUtc").groupBy("dateTimeUtc").agg(*(
        F.min(F.when(_limit(ram, a, b).isNotNull(), F.struct(_limit(ram, a, b).alias("mw"), "id", "cnecName")))
        .alias(f"_{i}") for i, (a, b) in enumerate(ways)))
    rows = found.select("dateTimeUtc", F.explode(F.array(*(
        F.struct(F.lit(a).alias("from_zone"), F.lit(b).alias("to_zone"), F.col(f"_{i}").alias("least"))
        for i, (a, b) in enumerate(ways)))).alias("_w"))
    return rows.where(F.col("_w.least").isNotNull()).select(
        "dateTimeUtc", "_w.from_zone", "_w.to_zone", F.col("_w.least.mw").alias("max_exchange_mw"),
        F.col("_w.least.cnecName").alias("limiting_cnec"))


def trade_lost(latest: DataFrame, prices: DataFrame, zones: Sequence[str] = FACTOR_ZONES,
               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per month and direction, the trade that constraints below the threshold prevented.

    The exchange limit of each MTU is found as published and with every
    in-scope constraint lifted to ``threshold`` of its capacity.  The energy
    between the two is worth the price difference where trade would have paid;
    ``prices`` has one price per MTU and zone.
    """
    ways = list(permutations(zones, 2))
    ram = nan_to_null("ram")
    short = in_study_scope() & (margin_ratio() < F.lit(threshold))
    lifted = F.when(short, F.greatest(ram, F.lit(threshold) * F.col("fmax") - F.col("aac"))).otherwise(ram)
    limits = latest.groupBy("dateTimeUtc").agg(*(
        F.min(_limit(margin, a, b)).alias(f"_{side}{i}")
        for i, (a, b) in enumerate(ways) for side, margin in (("p", ram), ("l", lifted))))
    hours = F.when(F.col("dateTimeUtc") < F.lit(QUARTER_HOUR_FROM), F.lit(1.0)).otherwise(F.lit(0.25))
    priced = limits.join(zone_price_maps(prices).withColumnRenamed("mtu", "dateTimeUtc"), "dateTimeUtc", "left")
    rows = priced.select(month_of().alias("month"), hours.alias("_h"), F.explode(F.array(*(
        F.struct(F.lit(a).alias("from_zone"), F.lit(b).alias("to_zone"), F.col(f"_p{i}").alias("published"),
                 F.col(f"_l{i}").alias("lifted"),
                 (F.try_element_at("prices", F.lit(b)) - F.try_element_at("prices", F.lit(a))).alias("gain"))
        for i, (a, b) in enumerate(ways)))).alias("_w")).select("month", "_h", "_w.*").where("published is not null")
    zero = F.lit(0.0)
    lost = F.greatest("lifted", zero) - F.greatest("published", zero)
    return rows.withColumn("_lost", lost).groupBy("month", "from_zone", "to_zone").agg(
        F.count("*").alias("mtus"), F.count_if(F.col("_lost") > 0).alias("short_mtus"),
        F.sum(F.col("_lost") * F.col("_h")).alias("lost_mwh"),
        F.sum(F.col("_lost") * F.col("_h") * F.greatest(F.coalesce("gain", zero), zero)).alias("lost_value_eur"))


def spread_attribution(latest: DataFrame, prices: DataFrame,
                       borders: Sequence[tuple[str, str]] = SPREAD_BORDERS) -> DataFrame:
    """Per MTU and border, the price difference, the part binding constraints explain and the main one.

    A binding constraint contributes its shadow price times the difference of
    the zones' factors.  Sums are rounded to 8 decimals before they are
    compared; equal ones go to the first name.
    """
    price = nan_to_null("shadowPrice")

    def contribution(a: str, b: str) -> Column:
        value = price * (_factor(a) - _factor(b))
        return F.when((price > 0) & (F.abs(value) < float("inf")), value).otherwise(F.lit(0.0))

    per_name = latest.groupBy("dateTimeUtc", "cnecName").agg(
        *(F.sum(contribution(a, b)).alias(f"_{i}") for i, (a, b) in enumerate(borders)))

    def top(i: int) -> Column:
        part = F.round(F.col(f"_{i}"), 8)
        return F.min(F.when(part != 0, F.struct((-F.abs(part)).alias("size"), "cnecName", part.alias("part"))))

    per_mtu = per_name.groupBy("dateTimeUtc").agg(
        *(F.sum(f"_{i}").alias(f"_s{i}") for i in range(len(borders))),
        *(top(i).alias(f"_t{i}") for i in range(len(borders))))
    rows = per_mtu.join(zone_price_maps(prices).withColumnRenamed("mtu", "dateTimeUtc"), "dateTimeUtc").select(
        F.col("dateTimeUtc").alias("mtu"), F.explode(F.array(*(
            F.struct(F.lit(a).alias("zone_a"), F.lit(b).alias("zone_b"),
                     F.round(F.try_element_at("prices", F.lit(b)) - F.try_element_at("prices", F.lit(a)), 8)
                     .alias("price_spread"),
                     (F.round(F.col(f"_s{i}"), 8) + F.lit(0.0)).alias("implied_spread"),
                     F.col(f"_t{i}.cnecName").alias("top_cnec"), F.col(f"_t{i}.part").alias("top_contribution"))
            for i, (a, b) in enumerate(borders)))).alias("_b"))
    return rows.select("mtu", "_b.*").where("price_spread is not null")


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------


def _latest(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The current version of each constraint key, with the columns a job needs."""
    return latest_versions(load_domain(spark, data_dir).select(
        "dateTimeUtc", "tso", "cnecName", "contName", "direction", "id", "publicationTimeUtc",
        *(f"ptdf_{z}" for z in FACTOR_ZONES), *columns))


def max_bilateral_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per MTU and direction, the largest exchange the constraints allow and what limits it, written."""
    return write_table(exchange_limits(_latest(spark, data_dir, "ram")), fresh_table_path(spark, "exchange_limits"))


def trade_lost_to_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and money the market lost because constraints offered less than 70%, written."""
    latest = _latest(spark, data_dir, "ram", "aac", "fmax", "cnecType")
    return write_table(trade_lost(latest, dedup_spot(spark, data_dir)), fresh_table_path(spark, "trade_lost"))


def price_spread_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price differences beside those that binding constraints explain, written."""
    return write_table(spread_attribution(_latest(spark, data_dir, "shadowPrice"), dedup_spot(spark, data_dir)),
                       fresh_table_path(spark, "price_spreads"))
