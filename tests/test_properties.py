"""Random small domains: the scoring methods equal a plain Python computation.

The rows are made up by Hypothesis, odd values included (NaN, infinities,
NULLs, padded and lower-case zones, repeated names).
"""

from __future__ import annotations

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridmargin.operators.methods import (
    cnec_hours_scores,
    market_weighted_scores,
    worst_constraint_scores,
)

ZONES = ["DK1", "DK2", " DK1", "DK2\t", "dk1", None]
MTUS = [datetime(2025, 1, 1, h) for h in range(3)]
NAMES = ["A", "B", "C"]
RATIOS = [0.0, 0.5, 0.7, 0.69999, 1.2, -0.3, math.inf, math.nan, None]
CAPACITY = [0.0, 10.0, -5.0, None, math.nan]

row = st.tuples(st.sampled_from(ZONES), st.sampled_from(MTUS + [None]), st.sampled_from(NAMES),
                st.sampled_from(RATIOS), st.sampled_from(CAPACITY), st.sampled_from(CAPACITY))
SCHEMA = ("id long, biddingZoneFrom string, dateTimeUtc timestamp, cnecName string, ratio double, "
          "ram double, aac double")


def clean(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def strip(z):
    return z.strip() or None if z is not None else None


def frame(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_methods_equal_brute_force(spark, rows):
    df = frame(spark, rows)
    # Worst constraint: trimmed zone, lowest ratio, ties to the smallest id.
    best = {}
    for i, (z, t, n, r, _, _) in enumerate(rows):
        z, r = strip(z), clean(r)
        if z in ("DK1", "DK2") and t is not None and r is not None:
            if (z, t) not in best or (r, i) < best[(z, t)][:2]:
                best[(z, t)] = (r, i, n)
    got = {(x.biddingZoneFrom, x.dateTimeUtc): (x.ratio, x.worst_cnec)
           for x in worst_constraint_scores(df, zones=["DK1", "DK2"]).collect()}
    assert got == {k: (v[0], v[2]) for k, v in best.items()}

    # Constraint hours and market weights: exact zone, rows with a ratio.
    names, bad, c, u = {}, {}, {}, {}
    for z, t, n, r, ram, aac in rows:
        r = clean(r)
        if z in ("DK1", "DK2") and t is not None and r is not None:
            key = (z, t)
            names.setdefault(key, set()).add(n)
            ok = r >= 0.7
            bad[key] = bad.get(key, 0) + (0 if ok else 1)
            w = (clean(ram) or 0.0) + (clean(aac) or 0.0)
            c[key] = c.get(key, 0.0) + (w if ok else 0.0)
            u[key] = u.get(key, 0.0) + (0.0 if ok else w)
    hours = {(x.biddingZoneFrom, x.dateTimeUtc): x.ratio for x in cnec_hours_scores(df).collect()}
    assert hours == {k: (len(names[k]) - bad[k]) / len(names[k]) for k in names}

    def share(cc, uu):
        if cc + uu == 0:
            return None if cc == 0 else math.copysign(math.inf, cc)
        return cc / (cc + uu)

    weighted = {(x.biddingZoneFrom, x.dateTimeUtc): x.ratio for x in market_weighted_scores(df).collect()}
    assert weighted == {k: share(c[k], u[k]) for k in names}
