"""Special functions that the likelihoods require and NumPy doesn't provide."""

import math

import numpy as np

# The recurrences shift arguments up by this much, so the asymptotic series are accurate to 1e-14.
_SHIFT = 16

# The normal tail threshold, and the number of terms that makes both expansions accurate to 1e-13.
_TAIL, _TERMS = 2.5, 70


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Return the logarithm of the gamma function for positive arguments."""
    z = x + _SHIFT
    w = 1 / z**2
    series = (1 / 12 - w * (1 / 360 - w * (1 / 1260 - w * (1 / 1680 - w / 1188)))) / z
    stirling = (z - 0.5) * np.log(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - sum(np.log(x + step) for step in range(_SHIFT))


def digamma(x: np.ndarray) -> np.ndarray:
    """Return the first derivative of ``log_gamma`` for positive arguments."""
    z = x + _SHIFT
    w = 1 / z**2
    series = (
        np.log(z) - 0.5 / z - w * (1 / 12 - w * (1 / 120 - w * (1 / 252 - w / 240)))
    )
    return series - sum(1 / (x + step) for step in range(_SHIFT))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Return the second derivative of ``log_gamma`` for positive arguments."""
    z = x + _SHIFT
    w = 1 / z**2
    series = 1 / z + w / 2 + w / z * (1 / 6 - w * (1 / 30 - w * (1 / 42 - w / 30)))
    return series + sum(1 / (x + step) ** 2 for step in range(_SHIFT))


def log_normal_density(z: np.ndarray) -> np.ndarray:
    """Return the log density of the standard normal distribution."""
    return -0.5 * (z * z + math.log(2 * math.pi))


def log_normal_between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the standard normal log probability of an interval, accurate far into the tails."""
    is_reflected = lower + upper < 0
    near = np.where(is_reflected, -upper, lower)
    far = np.where(is_reflected, -lower, upper)
    log_tail_near = _log_upper_tail(near)
    return log_tail_near + np.log(-np.expm1(_log_upper_tail(far) - log_tail_near))


def _log_upper_tail(z: np.ndarray) -> np.ndarray:
    """Return log P(Z > z) by power series near zero, or Laplace's continued fraction in the tails."""
    z_central = z.clip(-_TAIL, _TAIL)
    z_tail = np.maximum(np.abs(z), _TAIL)
    series, fraction = 1.0, z_tail
    for n in range(_TERMS, 0, -1):
        series = 1 + series * z_central**2 / (2 * n + 1)
        fraction = z_tail + n / fraction
    central = np.log(0.5 - np.exp(log_normal_density(z_central)) * z_central * series)
    tail = log_normal_density(z_tail) - np.log(fraction)
    return np.select([z > _TAIL, z < -_TAIL], [tail, np.log1p(-np.exp(tail))], central)
