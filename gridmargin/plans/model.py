"""Binding-risk model: which constraints are likely to bind the market.

A constraint binds when its shadow price is positive.  The model learns
from earlier MTUs how often constraints bound at each level of margin ratio
and scores later rows with that frequency.

It is a histogram classifier.  The margin ratio is cut into bins of fixed
width; each bin's binding rate over the training rows is shrunk toward the
overall training rate by ``smoothing`` pseudo-rows (empirical Bayes).  Rows
in bins unseen in training get the overall rate.  Training is one grouped
aggregation; scoring looks the bin up in a literal map, without a join.  The
model has one number per bin, so its size does not grow with the data.

Gradient-boosted trees on the ratio and the RAM and AAC shares of fmax
scored about the same on large samples but overfit small ones; distribution
factors, hour, contingency and the constraint's own history added only noise.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.functions.columns import nan_to_null
from gridmargin.operators.scope import DEFAULT_ZONES, study_scope
from gridmargin.plans.compliance import load_domain

TRAIN_UNTIL = datetime(2025, 10, 1, tzinfo=timezone.utc)
BIN_WIDTH = 0.05
SMOOTHING = 5.0


def labelled_rows(domain: DataFrame) -> DataFrame:
    """In-scope DK1 and DK2 rows, one per record id, with the binding label."""
    rows = study_scope(domain).where(
        F.col("biddingZoneFrom").isin(list(DEFAULT_ZONES))
        & F.col("dateTimeUtc").isNotNull() & F.col("cnecName").isNotNull()
        & F.col("ratio").isNotNull() & nan_to_null("shadowPrice").isNotNull()
    ).dropDuplicates(["id"])
    return rows.withColumn("label", (F.col("shadowPrice") > 0).cast("double"))


def ratio_bin(width: float = BIN_WIDTH):
    return F.floor(F.col("ratio") / F.lit(width)).cast("bigint")


def fit_binding_rates(train: DataFrame, width: float = BIN_WIDTH,
                      smoothing: float = SMOOTHING) -> tuple[dict[int, float], float]:
    """Smoothed binding rate per ratio bin, and the overall training rate, from one aggregation.

    Only one row per bin reaches the driver; an infinite ratio has the bin of
    the largest or smallest whole number.
    """
    bins = train.groupBy(ratio_bin(width).alias("bin")).agg(F.sum("label").alias("k"), F.count("*").alias("n")).collect()
    rows = sum(b.n for b in bins)
    prior = sum(b.k for b in bins) / rows if rows else 0.0
    return {b.bin: (b.k + prior * smoothing) / (b.n + smoothing) for b in bins}, prior


def score_binding(rows: DataFrame, rates: dict[int, float], prior: float,
                  width: float = BIN_WIDTH) -> DataFrame:
    """``id, p_binding`` for each row: the rate of its ratio bin, looked up in a literal map."""
    known = F.create_map(*(F.lit(x) for pair in sorted(rates.items()) for x in pair)).cast("map<bigint,double>")
    return rows.select("id", F.coalesce(F.try_element_at(known, ratio_bin(width)), F.lit(prior))
                       .cast("double").alias("p_binding"))


def train_and_score(domain: DataFrame, train_until: datetime = TRAIN_UNTIL,
                    width: float = BIN_WIDTH, smoothing: float = SMOOTHING) -> DataFrame:
    """Learn from rows before ``train_until``; return ``id, p_binding`` for rows from it on."""
    labelled = labelled_rows(domain)
    cut = F.lit(train_until.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    rates, prior = fit_binding_rates(labelled.where(F.col("dateTimeUtc") < cut), width, smoothing)
    return score_binding(labelled.where(F.col("dateTimeUtc") >= cut), rates, prior, width)


def binding_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binding probability of each in-scope DK1/DK2 row from the quarter-hour period on."""
    return train_and_score(load_domain(spark, data_dir))
