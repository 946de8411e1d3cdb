"""Focal loss (Lin et al., 2017) and heuristics that derive its parameters from the class balance."""

from formline.functions.expressions import divide_or_zero

# Lower bound on the true-class probability, so that a fully confident wrong prediction has a finite loss.
PROBABILITY_FLOOR = 1e-15

GAMMAS = (1.0, 2.0, 3.0, 4.0)

CLASS_COUNTS = {
    "negatives": "count_if(target = 0)",
    "positives": "count_if(target = 1)",
}

_FREQUENCIES = [
    divide_or_zero(count, "negatives + positives") for count in CLASS_COUNTS
]

# Ratio of majority to minority class frequency; 1 when only one class is present.
IMBALANCE_RATIO = f"coalesce(try_divide(greatest({', '.join(_FREQUENCIES)}), least({', '.join(_FREQUENCIES)})), 1D)"


def alpha(multiplier: float = 1.0) -> str:
    """Derive the class 1 weight from CLASS_COUNTS: the class 0 frequency, scaled and clipped to [0.1, 0.9]."""
    return f"least(greatest({_FREQUENCIES[0]} * {multiplier}D, 0.1D), 0.9D)"


def gamma(offset: float = 0.0) -> str:
    """Derive the focusing parameter from CLASS_COUNTS, adding 1 as the imbalance exceeds each of 2:1, 5:1 and 10:1."""
    increments = " + ".join(
        f"int({IMBALANCE_RATIO} > {threshold})" for threshold in (2, 5, 10)
    )
    return f"greatest(1 + {increments} + {offset}D, 0.5D)"


def unweighted_loss(focal_gamma: float) -> str:
    """Build the per-row focal loss expression from `target` and `probability`, before class weighting."""
    true_class_prob = (
        f"greatest(if(target = 1, probability, 1 - probability), {PROBABILITY_FLOOR}D)"
    )
    return f"-pow(1 - {true_class_prob}, {focal_gamma}D) * ln({true_class_prob})"
