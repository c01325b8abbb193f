"""Zero-filled ALS fits of any rank and regularisation, as linear combinations of a shared basis.

An ALS half step multiplies the fixed factors by the rating matrix on the left and by a small matrix
on the right. Only the small matrix depends on the hyperparameters, so fits initialized from the
leading columns of the same vectors stay in the span of the leading columns of one basis. Tasks
iterate that basis, and each fit's coefficients are derived from its Gram matrices.
"""

from collections.abc import Sequence
from itertools import cycle

import numpy as np

from tastegrid.kernels.objectives import Objective, Setting


class SharedBasis(Objective):
    """Multiplies the rating matrix by the fixed side's approximately orthonormalized basis."""

    is_traced = True

    def __init__(self, width: int):
        self.width = self.n_totals = width

    def terms(self, fixed_factors, rating):
        return (rating * factor for factor in fixed_factors)

    def solve(self, totals, gram, n_fixed):
        return totals @ np.triu(np.linalg.inv(_triangular_preconditioner(gram)))


def compute_final_loss(
    grams: Sequence[np.ndarray], params: Setting, n_users: int, n_products: int
) -> tuple[float, float]:
    """Return the squared error minus ``||R||^2``, and the penalty, for the fit with ``params``.

    ``grams`` holds the Gram matrices of the initial basis and of the basis after each half step.
    """
    leading_block = np.s_[: params.rank, : params.rank]
    identity = np.eye(params.rank)
    coefficients = identity
    for gram, n_fixed in zip(grams[:-1], cycle((n_products, n_users))):
        fixed_gram = coefficients.T @ gram[leading_block] @ coefficients
        inverse = np.linalg.pinv(
            fixed_gram + params.reg * n_fixed * identity, hermitian=True
        )
        rhs = _triangular_preconditioner(gram)[leading_block] @ coefficients
        coefficients = rhs @ inverse
    weighted_gram = coefficients.T @ grams[-1][leading_block]
    user_gram = fixed_gram
    product_gram = weighted_gram @ coefficients
    error = np.sum(user_gram * product_gram) - 2 * np.trace(weighted_gram @ rhs)
    penalty = params.reg * (
        n_products * np.trace(user_gram) + n_users * np.trace(product_gram)
    )
    return float(error), float(penalty)


def _triangular_preconditioner(gram: np.ndarray) -> np.ndarray:
    """Return an invertible upper-triangular matrix whose inverse preconditions the basis.

    Any such matrix gives the same fits, since their coefficients cancel it out. The regularized
    Cholesky factor keeps the columns from converging to the dominant direction, and exists even
    when they are linearly dependent.
    """
    ridge = 1e-9 * np.trace(gram) or 1.0
    return np.linalg.cholesky(gram + ridge * np.eye(len(gram))).T
