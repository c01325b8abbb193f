"""Default model parameters. Every operator that uses one also accepts it as an argument."""

# Rating scale. Used for reporting but never enforced.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Neighbourhood model.
MIN_COMMON_RATINGS = 10
NUM_NEIGHBORS = 200
NEIGHBORHOOD_STEP = 10
NEIGHBORHOOD_SIZES = tuple(
    range(NEIGHBORHOOD_STEP, NUM_NEIGHBORS + 1, NEIGHBORHOOD_STEP)
)
TRAIN_TENTHS = 7

# Matrix factorization model.
NUM_FACTORS = 15
REGULARIZATION = 0.001
ITERATIONS = 10
RATED_PENALTY = MAX_RATING

# Recommendation lists.
NUM_RECOMMENDATIONS = 5
DEFAULT_USER_ID = 3

# Accuracy targets for approximate jobs: minimum recall, and maximum relative error of a curve.
RECALL = 0.9
TOLERANCE = 0.03

# Rankings round values to this many decimals, so that summation order cannot reorder ties.
RANK_DECIMALS = 9

SEED = 42
INIT_SEEDS = tuple(range(SEED, SEED + 5))
