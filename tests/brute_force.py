"""Reference implementations of the models in plain Python and dense NumPy, plus random inputs."""

from collections import defaultdict
from itertools import combinations
from math import sqrt
from statistics import fmean

import numpy as np

Ratings = dict[tuple[int, int], float]

HOT_PRODUCT = 7
HEAVY_USER = 2**62
OUT_OF_RANGE_RATINGS = (0.0, -1.0, 0.49, 10.0)


def random_ratings(seed: int, n_users: int = 60, n_products: int = 150) -> Ratings:
    """Generate skewed ratings: a hot product, a user who rated everything, out-of-range values."""
    rng = np.random.default_rng(seed)
    products = [HOT_PRODUCT, -5, 2**63 - 1, *range(100, 100 + n_products - 3)]
    values = [*np.arange(0.5, 5.5, 0.5).tolist(), *OUT_OF_RANGE_RATINGS]
    popularity = 1 / np.arange(1, n_products + 1) ** 1.3
    ratings = {}
    for user in range(-3, n_users - 4):
        sample_size = rng.integers(1, 14)
        for index in {
            0,
            *rng.choice(n_products, sample_size, False, popularity / popularity.sum()),
        }:
            ratings[user, products[index]] = (
                0.0 if user == 0 else float(rng.choice(values))
            )
    return ratings | {
        (HEAVY_USER, product): float(rng.choice(values)) for product in products
    }


def as_rows(ratings: Ratings) -> list[tuple]:
    return [(*pair, rating) for pair, rating in ratings.items()]


def group_by_user(ratings: Ratings) -> dict[int, dict[int, float]]:
    by_user = defaultdict(dict)
    for (user, product), rating in ratings.items():
        by_user[user][product] = rating
    return dict(by_user)


def compute_shared_ratings(ratings: Ratings, min_common: int) -> list[tuple]:
    by_user, pairs = group_by_user(ratings), []
    for a, b in combinations(sorted(by_user), 2):
        shared = sorted(by_user[a].keys() & by_user[b].keys())
        if len(shared) >= min_common:
            pairs.append(
                (a, b, shared, *([by_user[user][p] for p in shared] for user in (a, b)))
            )
    return pairs


def build_similarity_graph(ratings: Ratings, min_common: int) -> list[tuple]:
    edges = []
    for a, b, shared, x, y in compute_shared_ratings(ratings, min_common):
        norms = sqrt(np.dot(x, x)) * sqrt(np.dot(y, y))
        edges.append((a, b, float(np.dot(x, y)) / norms if norms else 0.0, len(shared)))
    return edges


def best(scores: dict[int, float], n: int) -> list[tuple[int, float]]:
    return sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))[:n]


def neighbors(
    ratings: Ratings, min_common: int, k: int
) -> dict[int, list[tuple[int, float]]]:
    similarities = defaultdict(dict)
    for a, b, similarity, _ in build_similarity_graph(ratings, min_common):
        similarities[a][b] = similarities[b][a] = similarity
    return {user: best(scores, k) for user, scores in similarities.items()}


def compute_predictions(
    ratings: Ratings, pairs: list[tuple], min_common: int, k: int
) -> list[tuple]:
    by_user = group_by_user(ratings)
    top_neighbors = neighbors(ratings, min_common, k)
    user_means = {user: fmean(history.values()) for user, history in by_user.items()}
    rows = []
    for user, product in pairs:
        raters = [
            (neighbor, s)
            for neighbor, s in top_neighbors.get(user, [])
            if product in by_user[neighbor]
        ]
        deviations = [
            (s, by_user[neighbor][product] - user_means[neighbor])
            for neighbor, s in raters
        ]
        total_weight = sum(abs(s) for s, _ in deviations)
        offset = (
            sum(s * deviation for s, deviation in deviations) / total_weight
            if total_weight
            else 0.0
        )
        rows.append(
            (user, product, user_means.get(user, 0.0) + offset, len(deviations))
        )
    return rows


def compute_recommendations(
    ratings: Ratings,
    min_common: int,
    k: int,
    n: int,
    exclude_rated: bool = False,
    min_support: int = 1,
) -> list[tuple]:
    by_user, rows = group_by_user(ratings), []
    for user, top_neighbors in neighbors(ratings, min_common, k).items():
        candidates = defaultdict(list)
        for neighbor, similarity in top_neighbors:
            for product, rating in by_user[neighbor].items():
                if not (exclude_rated and product in by_user[user]):
                    candidates[product].append((similarity, rating))
        scores = {
            product: sum(s * r for s, r in neighbor_ratings) / total_weight
            for product, neighbor_ratings in candidates.items()
            if len(neighbor_ratings) >= min_support
            and (total_weight := sum(s for s, _ in neighbor_ratings))
        }
        rows += [(user, rank, *item) for rank, item in enumerate(best(scores, n), 1)]
    return rows


def to_dense_matrix(ratings: Ratings) -> tuple[np.ndarray, list[int], list[int]]:
    """Return the zero-filled rating matrix and its user and product IDs in first-seen order."""
    users, products = (list(dict.fromkeys(ids)) for ids in zip(*ratings))
    row_index, column_index = (
        {id: index for index, id in enumerate(ids)} for ids in (users, products)
    )
    matrix = np.zeros((len(users), len(products)))
    for (user, product), rating in ratings.items():
        matrix[row_index[user], column_index[product]] = rating
    return matrix, users, products


def init_factors(products, rank: int = 15, seed: int = 42) -> np.ndarray:
    hashes = [
        [(7919 * p + 104729 * j + seed) ** 2 % 1000003 for j in range(rank)]
        for p in products
    ]
    return np.array(hashes) / 1000003


def als_half_step(
    matrix: np.ndarray, fixed_factors: np.ndarray, reg: float = 0.001
) -> np.ndarray:
    regularized_gram = fixed_factors.T @ fixed_factors + reg * len(
        fixed_factors
    ) * np.eye(fixed_factors.shape[1])
    return matrix @ fixed_factors @ np.linalg.inv(regularized_gram)


def fit_als(
    matrix: np.ndarray,
    initial_factors: np.ndarray,
    iterations: int = 10,
    reg: float = 0.001,
):
    """Return the final user and product factors, and the RMSE and objective per iteration."""
    (m, n), products, rmse_history, objective_history = (
        matrix.shape,
        initial_factors,
        [],
        [],
    )
    for _ in range(iterations):
        users = als_half_step(matrix, products, reg)
        products = als_half_step(matrix.T, users, reg)
        squared_error = float(np.sum((matrix - users @ products.T) ** 2))
        rmse_history.append(sqrt(squared_error / (m * n)))
        objective_history.append(
            squared_error + reg * float(n * np.sum(users**2) + m * np.sum(products**2))
        )
    return users, products, rmse_history, objective_history


def best_products(
    matrix: np.ndarray, users: np.ndarray, products: np.ndarray
) -> list[tuple]:
    """Return each row's top column after penalizing rated ones by 5, and its unpenalized score."""
    scores = users @ products.T
    top_columns = np.round(scores - 5 * (matrix >= 0.5), 9).argmax(axis=1)
    return [
        (column, float(scores[row, column]))
        for row, column in enumerate(top_columns.tolist())
    ]


def entries(ids, vectors: np.ndarray, *labels: str) -> list[tuple]:
    """Explode the vectors into ``(*labels, id, position, value)`` rows."""
    rows = zip(ids, vectors.tolist())
    return [(*labels, id, *entry) for id, vector in rows for entry in enumerate(vector)]


def format_report_lines(top_products: list[tuple]) -> list[str]:
    """Format ``(user, top product, score)`` rows as text report lines."""
    return [
        f"The product predicted for user_id {user}: for product_id {product}: "
        f"Predicted rating is {score:z.6f} "
        for user, product, score in sorted(top_products)
    ]
