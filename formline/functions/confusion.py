"""Binary classification metrics as SQL expressions over the confusion matrix counts `tp`, `fp`, `fn` and `tn`.

Products are computed in double precision, because billions of rows would overflow 64-bit integers.
"""

from formline.functions.expressions import divide_or_zero

CONFUSION_COUNT_COLUMNS = ("tp", "fp", "fn", "tn")

HAS_VALID_PREDICTION = "target IN (0, 1) AND target_prediction IN (0, 1)"
HAS_VALID_SCORE = "target IN (0, 1) AND probability BETWEEN 0 AND 1"

_CONFUSION_DETERMINANT = "(double(tp) * tn - double(fp) * fn)"

ACCURACY = "try_divide(tp + tn, tp + fp + fn + tn)"
PRECISION = divide_or_zero("tp", "tp + fp")
RECALL = divide_or_zero("tp", "tp + fn")
F1 = divide_or_zero("2 * tp", "2 * tp + fp + fn")

# Cohen's kappa, rearranged so that it is exactly 0 at chance level. Null when chance agreement is 1.
KAPPA = f"try_divide(2 * {_CONFUSION_DETERMINANT}, double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))"

# Matthews correlation coefficient; 0 when a row or column of the confusion matrix is empty.
MCC = divide_or_zero(
    _CONFUSION_DETERMINANT, "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
)


def confusion_counts(
    label: str = "target", prediction: str = "target_prediction", weight: str = "1"
) -> dict[str, str]:
    """Build aggregate expressions for the confusion matrix counts over 0/1 columns, with 1 as the positive class."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return {
        name: f"coalesce(sum(if({label} = {actual} AND {prediction} = {predicted}, {weight}, 0)), 0)"
        for name, (actual, predicted) in cells.items()
    }
