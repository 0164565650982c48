"""Distributed training and inference for rating, text and user models.

Every job takes a ``data_dir`` containing either a built warehouse or landed documents.
Prediction jobs use a temporal split: they train on reviews before the holdout year and predict on
the rest, so their output reflects out-of-sample performance.
"""

from reviewmart.errors import NotConvergedError

HOLDOUT_YEAR = 2023
SEED = 7
# Default feature hashing dimension for the text models.
NUM_HASH_FEATURES = 2**16
# Every fit stops at a convergence tolerance. Reaching this iteration limit is an error.
MAX_ITERATIONS = 1000


def require_converged(model_name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"{model_name} did not settle within {iterations} steps"
        )
