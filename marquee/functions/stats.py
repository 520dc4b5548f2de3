"""Small numeric helpers evaluated on the Spark driver (constants only)."""

from __future__ import annotations

from statistics import NormalDist


def central_z(coverage: float) -> float:
    """Standard normal quantile for a central interval of the given coverage."""
    if not 0.0 < coverage < 1.0:
        raise ValueError("coverage must lie strictly between 0 and 1")
    return NormalDist().inv_cdf((1.0 + coverage) / 2.0)
