"""Latent factor models, which score a user-product pair by the dot product of their vectors.

Vector tables have the columns ``id, features``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
)

from tastegrid import defaults
from tastegrid.functions import vectors
from tastegrid.functions.draws import MODULUS, portable_random_int, random_uniform
from tastegrid.kernels import arrays
from tastegrid.operators.joins import SkewLimits, salted_join
from tastegrid.operators.ordering import collect_in_order
from tastegrid.session import parallel_map
from tastegrid.storage.scratch import materialize
from tastegrid.storage.versions import OutputFolder

VECTOR_SCHEMA = "id bigint, features array<double>"


def complete_vectors(table: DataFrame, rank: int = defaults.NUM_FACTORS) -> DataFrame:
    """Return ``id, features`` for the rows whose vector has exactly ``rank`` finite values."""
    renamed = table.select(col(table.columns[0]).alias("id"), "features")
    return renamed.filter(vectors.is_valid_vector("features", rank))


def portable_init_vector(
    rank: int = defaults.NUM_FACTORS, seed: int = defaults.SEED
) -> Column:
    """Return an initial vector in ``[0, 1)`` for each ``id``, reproducible in other systems."""
    return transform(
        _feature_indices(rank),
        lambda position: portable_random_int("id", position, seed) / MODULUS,
    )


def small_init_vector(
    rank: int, scale: float = 0.1, seed: int = defaults.SEED
) -> Column:
    """Return an initial vector for each ``id``, uniform between ``-scale`` and ``scale``."""
    return transform(
        _feature_indices(rank),
        lambda position: (2 * random_uniform(seed, "id", position) - 1) * scale,
    )


def random_entries(
    keys: DataFrame, rank: int = defaults.NUM_FACTORS, seed: int = defaults.SEED
) -> DataFrame:
    """Generate an independent ``value`` in ``[0, 1)`` for each row of ``keys`` and ``position``."""
    entries = keys.withColumn("position", explode(_feature_indices(rank)))
    return entries.withColumn("value", random_uniform(seed, *entries.columns))


def _feature_indices(rank: int) -> Column:
    return sequence(lit(0), lit(rank - 1))


def explode_features(table: DataFrame) -> DataFrame:
    """Explode ``features`` into one ``position, value`` row per element."""
    return table.selectExpr(
        "* EXCEPT (features)", "posexplode(features) AS (position, value)"
    )


def product_vectors(table: DataFrame, rank: int = defaults.NUM_FACTORS) -> DataFrame:
    """Return the valid product vectors from a table of ids and ``features``, or from model entries."""
    if "features" not in table.columns:
        entries = table.filter("side = 'product'")
        table = collect_in_order(entries, ["id"], "position", features="value")
    return complete_vectors(table, rank)


def compute_gram_matrix(
    table: DataFrame, rank: int = defaults.NUM_FACTORS
) -> tuple[np.ndarray, int]:
    """Return ``F^T F`` for the vectors ``F``, and their count. Only ``rank`` rows are collected."""
    rows = (
        table.selectExpr("features", "posexplode(features) AS (i, entry)")
        .groupBy("i")
        .agg(vectors.weighted_sum("entry", "features", rank), F.count("*"))
        .collect()
    )
    gram, count = np.zeros((rank, rank)), 0
    for i, sums, count in rows:
        gram[i] = sums
    return gram, count


def compute_regularized_gram(
    table: DataFrame,
    rank: int = defaults.NUM_FACTORS,
    reg: float = defaults.REGULARIZATION,
) -> np.ndarray:
    """Return ``F^T F + reg * N * I``. Unrated cells count as zeros, so all rows of an update share it."""
    gram, count = compute_gram_matrix(table, rank)
    return gram + reg * count * np.eye(rank)


def solve_user_factors(
    ratings: DataFrame,
    products: DataFrame,
    rank: int = defaults.NUM_FACTORS,
    reg: float = defaults.REGULARIZATION,
    limits: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Solve for the least squares vector of each user in ``ratings``, holding ``products`` fixed.

    Unrated cells count as zeros but add nothing to the right-hand side, so only ratings are read.
    A user who rated none of the products gets the zero vector. ``ratings`` should be materialized.
    """
    gram_inverse = np.linalg.pinv(
        compute_regularized_gram(products, rank, reg), hermitian=True
    )
    weighted_sums = (
        _with_vectors(ratings, products.withColumnRenamed("id", "product_id"), limits)
        .groupBy(col("user_id").alias("id"))
        .agg(vectors.weighted_sum("rating", "features", rank).alias("total"))
    )

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user_factors = arrays.to_matrix(batch["total"], rank) @ gram_inverse
            yield pa.record_batch(
                {"id": batch["id"], "features": arrays.from_matrix(user_factors)}
            )

    return weighted_sums.mapInArrow(solve, VECTOR_SCHEMA)


def _with_vectors(
    ratings: DataFrame, products: DataFrame, limits: SkewLimits
) -> DataFrame:
    """Left join each rating with its product's ``features``, keeping partition sizes bounded.

    The downstream aggregation keeps partial sums for every user in a partition, so hot products
    must be split across partitions.
    """
    if ratings.count() <= limits.hashed_ratings:
        return ratings.join(products, "product_id", "left")
    rated_products = (
        ratings.select("product_id").distinct().join(products, "product_id", "left")
    )
    rows_per_task = 1 + limits.hashed_ratings
    return salted_join(
        ratings,
        materialize(rated_products, "keys"),
        "product_id",
        1 + rows_per_task // 100,
        rows_per_task,
    )


@dataclass(frozen=True)
class FactorModel:
    """Factor vectors of length ``rank`` for ``users`` and ``products``."""

    users: DataFrame
    products: DataFrame
    rank: int = defaults.NUM_FACTORS
    schema: ClassVar[str] = VECTOR_SCHEMA

    def write(self, path: str) -> None:
        """Write the ``users`` and ``products`` tables as Parquet under a new ``path``."""
        tables = {f"{path}/users": self.users, f"{path}/products": self.products}
        parallel_map(
            self.users.sparkSession,
            lambda table_path: tables[table_path].write.parquet(table_path),
            tables,
        )

    def save(self, folder: OutputFolder) -> "FactorModel":
        """Publish the model as the folder's next version and return it reloaded from storage."""
        with folder.publishing() as path:
            self.write(path)
        return self.load(folder, self.rank)

    @classmethod
    def load(
        cls, folder: OutputFolder, rank: int = defaults.NUM_FACTORS
    ) -> "FactorModel":
        """Load the latest published model."""
        path = folder.current_path()
        reader = folder.spark.read.schema(cls.schema)
        return cls(
            reader.parquet(f"{path}/users"), reader.parquet(f"{path}/products"), rank
        )

    def entries(self) -> DataFrame:
        """Return one ``side, id, position, value`` row per vector element."""
        users = self.users.selectExpr("'user' AS side", "id", "features")
        return explode_features(
            users.union(self.products.selectExpr("'product'", "id", "features"))
        )

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add the dot product for each ``user_id, product_id`` row, or null if a vector is missing."""
        return (
            rows.join(self.users.toDF("user_id", "of_user"), "user_id", "left")
            .join(self.products.toDF("product_id", "of_product"), "product_id", "left")
            .select(
                *rows.columns,
                vectors.dot("of_user", "of_product", self.rank).alias(name),
            )
        )

    def reconstruction_error(self, ratings: DataFrame) -> DataFrame:
        """Return one row of ``n_users, n_products, n_rated, rmse``, treating unrated cells as 0.

        The squared scores of all cells sum to ``sum((U^T U) * (V^T V))``, multiplied elementwise,
        so only the rated cells are scanned, to correct their contribution to that sum.
        """
        (user_gram, n_users), (product_gram, n_products) = parallel_map(
            ratings.sparkSession,
            lambda df: compute_gram_matrix(df, self.rank),
            [self.users, self.products],
        )
        correction = expr("coalesce(sum(rating * (rating - 2 * score)), 0D)")
        squared_error = greatest(
            correction + float((user_gram * product_gram).sum()), lit(0.0)
        )
        return (
            self.score(ratings)
            .filter("score IS NOT NULL")
            .agg(
                lit(n_users).cast("bigint").alias("n_users"),
                lit(n_products).cast("bigint").alias("n_products"),
                F.count("*").alias("n_rated"),
                sqrt(try_divide(squared_error, lit(float(n_users * n_products)))).alias(
                    "rmse"
                ),
            )
        )


class BiasedModel(FactorModel):
    """A factor model that adds a per-user and a per-product ``bias`` to every score."""

    schema = f"{VECTOR_SCHEMA}, bias double"

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        score = vectors.dot("of_user", "of_product", self.rank) + expr(
            "user_bias + product_bias"
        )
        products = self.products.toDF("product_id", "of_product", "product_bias")
        return (
            rows.join(
                self.users.toDF("user_id", "of_user", "user_bias"), "user_id", "left"
            )
            .join(products, "product_id", "left")
            .select(*rows.columns, score.alias(name))
        )
