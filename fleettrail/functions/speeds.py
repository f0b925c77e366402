"""Speed thresholds and the colour ramp of the speed map. Speeds are in metres per second."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PLAUSIBLE_SPEED = 45
"""Upper bound on bus speed. Higher readings indicate a faulty odometer or clock."""

SLOW_SPEED = 4
"""Speeds below this threshold count as slow and are shown in solid red on the map."""

# The map's red-to-green ramp, as speed: (red, green, blue).
COLOUR_RAMP = {
    0: (244, 32, 4),
    4: (244, 32, 4),
    7: (209, 83, 4),
    10: (245, 183, 121),
    15: (249, 249, 71),
    20: (4, 244, 32),
}


def is_plausible() -> Column:
    """Return whether a row's ``speed`` is within the plausible range for a bus."""
    return F.col("speed").between(0, MAX_PLAUSIBLE_SPEED)


def is_slow() -> Column:
    """Return whether a row's ``speed`` is below :data:`SLOW_SPEED`."""
    return F.col("speed") < SLOW_SPEED


def band(speed: Column, bounds: Sequence[int] = tuple(COLOUR_RAMP)) -> Column:
    """Return the lower bound of the speed's bucket, given ascending ``bounds``. Lower speeds use the first bucket."""
    return F.coalesce(
        *(F.when(speed < high, low) for low, high in pairwise(bounds)),
        F.lit(bounds[-1])
    )


def colour_columns(speed: Column) -> dict[str, Column]:
    """Linearly interpolate ``red``, ``green`` and ``blue`` along the colour ramp, clamping at both ends."""
    clamped = F.greatest(speed, F.lit(float(min(COLOUR_RAMP))))
    segments = [
        (
            clamped < high,
            (clamped - low) / (high - low),
            COLOUR_RAMP[low],
            COLOUR_RAMP[high],
        )
        for low, high in pairwise(COLOUR_RAMP)
    ]

    def interpolate_channel(index: int) -> Column:
        cases = (
            F.when(in_range, a[index] + fraction * (b[index] - a[index]))
            for in_range, fraction, a, b in segments
        )
        return F.coalesce(*cases, F.lit(float(COLOUR_RAMP[max(COLOUR_RAMP)][index])))

    return {
        "red": interpolate_channel(0),
        "green": interpolate_channel(1),
        "blue": interpolate_channel(2),
    }
