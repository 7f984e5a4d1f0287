"""Day-ahead spot prices: parsing, cleaning and price convergence.

The price-convergence method removes, per assessed zone, the MTUs in which
all zones of its neighbourhood had exactly the same price.  Everything here
is grouped on (MTU, zone) or on the MTU; a group holds at most one row per
bidding zone, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.functions.columns import (
    coerce_timestamp,
    decimal_comma_number,
    require_columns,
    trim_zone,
)
from gridmargin.sources.text_files import file_rows

# Convergence rules: assessed zone -> zones whose prices must all be equal.
DEFAULT_CONVERGENCE_RULES = {"DK1": ("DK1", "DK2"), "DK2": ("DK1", "DK2", "SE4")}

# Borders between bidding zones used to group zones into price regions.
DEFAULT_BORDERS = (
    ("DK1", "DK2"), ("DK2", "SE4"), ("DK1", "DE_LU"), ("DK1", "NO2"), ("SE3", "SE4"),
    ("DK1", "SE3"), ("SE3", "NO1"), ("SE3", "FI"), ("FI", "EE"), ("EE", "LT"), ("LT", "PL"),
    ("DE_LU", "NL"), ("DE_LU", "PL"), ("NO1", "NO2"), ("DK2", "DE_LU"), ("SE4", "PL"),
    ("SE4", "LT"), ("NO2", "NL"),
)


# Column names in published price files and the names used here.
PUBLISHED_NAMES = {
    "DateTime(UTC)": "DateTimeUTC",
    "Price[Currency/MWh]": "PricePerMWh",
    "UpdateTime(UTC)": "UpdateTimeUTC",
}

# The columns of published price files that are parsed.
PUBLISHED_PRICE_COLUMNS = ("DateTime(UTC)", "MapCode", "Price[Currency/MWh]", "UpdateTime(UTC)", "Sequence")


def parse_spot_prices(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed spot rows from raw text lines; no line is dropped.

    ``mtu`` and ``update_time`` parse ``DateTimeUTC`` and ``UpdateTimeUTC``
    (text without an offset is UTC).  ``price`` and ``sequence`` accept a
    decimal comma; anything but a plain number is NULL.  ``MapCode`` stays
    untrimmed.  Columns may carry their published names, such as
    ``DateTime(UTC)``.  ``keep`` names raw columns to carry along as text.
    """
    raw = raw.withColumnsRenamed(PUBLISHED_NAMES)
    require_columns(raw, ["source_file", "line_no", "DateTimeUTC", "MapCode", "PricePerMWh"])

    def optional(name: str, convert) -> Column:
        return convert(name) if name in raw.columns else F.lit(None)

    return raw.select(
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        coerce_timestamp("DateTimeUTC").alias("mtu"),
        "MapCode",
        decimal_comma_number("PricePerMWh").alias("price"),
        optional("UpdateTimeUTC", coerce_timestamp).cast("timestamp").alias("update_time"),
        optional("Sequence", decimal_comma_number).cast("double").alias("sequence"),
        *keep,
    )


def spot_file_prices(files: DataFrame) -> DataFrame:
    """Typed spot prices of published price files held as rows (``file_name``, ``content``).

    Each file is read by its own header; a row is known by ``file_name`` and
    ``line_no``.  A file may lack the sequence and the update time.
    """
    lines = file_rows(files, PUBLISHED_PRICE_COLUMNS).withColumnRenamed("file_name", "source_file")
    return parse_spot_prices(lines).withColumnRenamed("source_file", "file_name")


def with_clean_zone(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("zone", trim_zone("MapCode"))


def valid_prices(parsed: DataFrame) -> DataFrame:
    """Parsed lines with a time, a price and a non-empty trimmed zone."""
    return with_clean_zone(parsed).where(
        F.col("mtu").isNotNull() & F.col("price").isNotNull() & F.col("zone").isNotNull()
    )


def spot_price_dedup(parsed: DataFrame) -> DataFrame:
    """One price per (MTU, trimmed zone): the first valid line by file name, then line number."""
    first = valid_prices(parsed).groupBy("mtu", "zone").agg(
        F.min(F.struct("source_file", "line_no", "price")).alias("_f")
    )
    return first.select(
        "mtu", "zone", F.col("_f.price").alias("price"),
        F.col("_f.source_file").alias("source_file"), F.col("_f.line_no").alias("line_no"),
    )


def quarantine_reason(zone_col: str = "zone") -> Column:
    """First failing rule of a parsed spot line, NULL when it is usable."""
    return (
        F.when(F.col("mtu").isNull(), F.lit("bad_time"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(F.col(zone_col).isNull(), F.lit("missing_zone"))
    )


def check_spot_lines(raw: DataFrame) -> DataFrame:
    """Parsed lines with their trimmed zone, raw texts, first failing rule (``reason``) and ``status``."""
    parsed = with_clean_zone(parse_spot_prices(raw, keep=("DateTimeUTC", "PricePerMWh")))
    return parsed.withColumn("reason", quarantine_reason()).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")))


def spot_price_conflicts(parsed: DataFrame) -> DataFrame:
    """(MTU, zone) pairs whose valid lines carry at least two different prices."""
    grouped = valid_prices(parsed).groupBy("mtu", "zone").agg(
        F.count("*").alias("lines"),
        F.count_distinct("price").alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return grouped.where(F.col("prices") >= 2)


def spot_price_daily_stats(dedup: DataFrame) -> DataFrame:
    """Per zone and UTC day: number of MTUs and min, max and plain mean price."""
    return dedup.groupBy("zone", F.to_date("mtu").alias("day")).agg(
        F.count("*").alias("mtus"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def _literal_map(mapping: Mapping[str, Column]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), v) for k, v in mapping.items()))


def converged_mtus(dedup: DataFrame,
                   rules: Mapping[str, Sequence[str]] = DEFAULT_CONVERGENCE_RULES) -> DataFrame:
    """(assessed_zone, mtu) where every member zone has a price and all prices are equal.

    Each price row is fanned out to the assessed zones whose neighbourhood
    contains its zone through a literal map, so no join is needed; one
    aggregation on (assessed zone, MTU) then checks completeness and
    equality.  Timestamps must match exactly: an hourly price does not stand
    for the quarter hours inside it.
    """
    members: dict[str, list[str]] = {}
    for assessed, zones in rules.items():
        for z in dict.fromkeys(zones):
            members.setdefault(z, []).append(assessed)
    member_map = _literal_map({z: F.array(*[F.lit(a) for a in a_list])
                               for z, a_list in members.items()})
    size_map = _literal_map({a: F.lit(len(set(z))) for a, z in rules.items()})
    fanned = dedup.where(F.col("zone").isin(list(members))).select(
        "mtu", "zone", "price", F.explode(F.element_at(member_map, F.col("zone"))).alias("assessed_zone")
    )
    grouped = fanned.groupBy("assessed_zone", "mtu").agg(
        F.count_distinct("zone").alias("_n"), F.min("price").alias("_lo"), F.max("price").alias("_hi")
    )
    return grouped.where(
        (F.col("_n") == F.element_at(size_map, F.col("assessed_zone")))
        & (F.col("_lo") == F.col("_hi"))
    ).select("assessed_zone", "mtu")


def exclude_converged(rows: DataFrame, converged: DataFrame, zone_col: str = "biddingZoneFrom",
                      datetime_col: str = "dateTimeUtc") -> DataFrame:
    """Remove rows whose trimmed (zone, MTU) is a converged (assessed_zone, mtu).

    The zone is trimmed in the output.  Rows of other zones and rows with a
    NULL zone or MTU are kept.  Written as an anti-join so the optimizer can
    broadcast the converged MTUs when adaptive execution measures them small.
    """
    trimmed = rows.withColumn(zone_col, trim_zone(zone_col))
    keys = converged.select(
        F.col("assessed_zone").alias("_zone"), F.col("mtu").alias("_mtu")
    )
    cond = (trimmed[zone_col] == keys["_zone"]) & (trimmed[datetime_col] == keys["_mtu"])
    return trimmed.join(keys, cond, "left_anti")


def zone_price_maps(dedup: DataFrame) -> DataFrame:
    """One row per MTU with a map zone -> price (at most one entry per bidding zone)."""
    return dedup.groupBy("mtu").agg(
        F.map_from_entries(F.collect_list(F.struct("zone", "price"))).alias("prices")
    )


def price_convergence_share(dedup: DataFrame, zones: Sequence[str] | None = None) -> DataFrame:
    """For each zone pair, MTUs with both prices and MTUs with equal prices.

    Each MTU's prices (at most one per bidding zone) are paired in zone order
    and counted per pair before the shuffle.  ``zones`` limits the zones
    paired.  Fewer than two zones give no rows.
    """
    if zones is not None:
        dedup = dedup.where(F.col("zone").isin(list(zones)))
    priced = dedup.groupBy("mtu").agg(F.sort_array(F.collect_list(F.struct("zone", "price"))).alias("_p"))
    first = priced.select("_p", F.posexplode("_p").alias("_i", "_a"))
    pairs = first.select("_a", F.explode(F.slice("_p", F.col("_i") + 2, F.size("_p"))).alias("_b"))
    return pairs.groupBy(F.col("_a.zone").alias("zone_a"), F.col("_b.zone").alias("zone_b")).agg(
        F.count("*").alias("both_priced"), F.count_if(F.col("_a.price") == F.col("_b.price")).alias("equal_mtus"),
    ).withColumn("share", F.col("equal_mtus") / F.col("both_priced"))


def price_coupling_clusters(dedup: DataFrame,
                            borders: Sequence[tuple[str, str]] = DEFAULT_BORDERS) -> DataFrame:
    """Price regions per MTU: connected components of zones over borders with equal prices.

    Each MTU is one row with its zone prices.  Component labels start as the
    zone code and each pass lowers a zone's label to the smallest label of a
    neighbour across an open border (both prices present and equal).  As
    many passes as zones guarantee convergence for any chain.  All of it runs
    as array expressions inside the JVM, one row per MTU.
    """
    edges = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
        for x, y in borders for a, b in ((x, y), (y, x))
    ])
    per_mtu = zone_price_maps(dedup).withColumn("zs", F.array_sort(F.map_keys("prices")))
    zs, prices = F.col("zs"), F.col("prices")

    def open_border(e: Column) -> Column:
        return (
            (F.element_at(prices, e["a"]) == F.element_at(prices, e["b"]))
            & F.array_contains(zs, e["a"]) & F.array_contains(zs, e["b"])
        )

    def relax(labels: Column) -> Column:
        return F.transform(labels, lambda lab, i: F.array_min(F.concat(
            F.array(lab),
            F.transform(
                F.filter(edges, lambda e: (e["a"] == F.element_at(zs, i + 1)) & open_border(e)),
                lambda e: F.element_at(labels, F.array_position(zs, e["b"]).cast("int")),
            ),
        )))

    labels = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(zs), F.lit(1))), zs,
                         lambda acc, _: relax(acc))
    with_labels = per_mtu.withColumn("labels", labels)
    exploded = with_labels.select(
        "mtu", "labels", F.posexplode("zs").alias("_i", "zone")
    ).withColumn("region", F.element_at("labels", F.col("_i") + 1))
    return exploded.select(
        "mtu", "zone", "region",
        F.size(F.filter("labels", lambda x: x == F.col("region"))).cast("bigint").alias("region_size"),
    )
