"""Value scales, colour classes and the colour ramp of the map."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeatlas.functions.headers import USD_M

# The fourteen evenly spaced stops of the map ramp: seven blues from dark to
# light, then seven greens from light to dark.
RAMP_STOPS = (
    "#08306b", "#08519c", "#2171b5", "#4292c6", "#6baed6", "#9ecae1", "#c6dbef",
    "#c7e9c0", "#a1d99b", "#74c476", "#41ab5d", "#238b45", "#006d2c", "#00441b",
)
N_BINS = 50
LOOKUP_SIZE = 256
MISSING_COLOR = "#dddddd"


def ramp_colors(stops=RAMP_STOPS, n_bins: int = N_BINS, lookup_size: int = LOOKUP_SIZE) -> list[str]:
    """``n_bins`` colours along the straight lines between evenly spaced ``stops``.

    Bins read the nearest lower of ``lookup_size`` evenly spaced points of the ramp.
    """
    points = np.minimum(np.arange(n_bins) / (n_bins - 1) * lookup_size, lookup_size - 1).astype(int)
    at = points / (lookup_size - 1) * (len(stops) - 1)
    channels = [np.interp(at, range(len(stops)), [int(s[k:k + 2], 16) for s in stops]).round().astype(int)
                for k in (1, 3, 5)]
    return ["#%02x%02x%02x" % rgb for rgb in zip(*channels)]


COLOR_RAMP = ramp_colors()


def log_scale_positive(value: Column, value_type: Column) -> Column:
    """Map scale: ln(1 + x) of positive USD values, null otherwise; other measures pass."""
    return F.when(value_type == F.lit(USD_M), F.when(value > 0, F.log1p(value))).otherwise(value)


def log_scale_raw(value: Column, value_type: Column) -> Column:
    """Ranking scale: ln(1 + x) for x > -1, -infinity at -1, null below; other measures pass."""
    usd = (F.when(value > -1, F.log1p(value))
           .when(value == -1, F.lit(float("-inf"))))
    return F.when(value_type == F.lit(USD_M), usd).otherwise(value)


def minmax_bin(scaled: Column, lo: Column, hi: Column, n_bins: int = N_BINS) -> Column:
    """Min-max normalise, clip to [0, 1], scale to n_bins - 1 and round half to even.

    Null stays null; -infinity and a zero range give bin 0.
    """
    norm = (scaled - lo) / (hi - lo)
    clipped = F.least(F.greatest(norm, F.lit(0.0)), F.lit(1.0))
    return (F.when(scaled.isNull(), F.lit(None).cast("int"))
            .when(scaled == F.lit(float("-inf")), F.lit(0))
            .when(hi == lo, F.lit(0))
            .otherwise(F.rint(clipped * float(n_bins - 1)).cast("int")))


def ramp_color(color_bin: Column, colors=None) -> Column:
    """Colour of a bin; the missing colour for a null bin."""
    ramp = F.array(*[F.lit(c) for c in (colors or COLOR_RAMP)])
    return F.coalesce(F.try_element_at(ramp, color_bin + 1), F.lit(MISSING_COLOR))


def is_finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))
