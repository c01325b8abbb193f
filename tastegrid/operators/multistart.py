"""Multi-start ALS: factorise one matrix from several initialisations in the same passes.

Alternating least squares stops after a fixed number of iterations, so its result depends on the
initialisation. The fits' factor vectors are concatenated, so extra starts only widen the rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit

from tastegrid import defaults
from tastegrid.kernels.objectives import Setting, ZeroFilled
from tastegrid.operators.als import Factorization, Loss
from tastegrid.operators.factors import FactorModel
from tastegrid.operators.search import best_product
from tastegrid.session import parallel_map


@dataclass(frozen=True)
class Fits:
    """The final ``models`` and per-iteration ``losses``, with one entry per initialisation."""

    models: list[FactorModel]
    losses: list[list[Loss]]

    @classmethod
    def run(
        cls,
        ratings: DataFrame,
        products: DataFrame,
        initializers: Sequence[Column],
        hyperparams: Setting = Setting(),
        iterations: int = defaults.ITERATIONS,
    ) -> "Fits":
        """Fit one model per initializer to materialized ``ratings``.

        Each of the ``initializers`` is a vector expression over a table of product ``id`` values.
        """
        if not initializers:
            raise ValueError("At least one start is needed.")
        n_fits, rank = len(initializers), hyperparams.rank
        initial_factors = products.select("id", concat(*initializers).alias("features"))
        factorization = Factorization(
            ratings, initial_factors, ZeroFilled(*[hyperparams] * n_fits)
        )
        losses = factorization.run(iterations)
        joint_model = factorization.model()

        def extract_model(fit_index: int) -> FactorModel:
            columns = "id", F.slice("features", 1 + fit_index * rank, rank).alias(
                "features"
            )
            return FactorModel(
                joint_model.users.select(*columns),
                joint_model.products.select(*columns),
                rank,
            )

        return cls(
            [*map(extract_model, range(n_fits))],
            [losses[fit_index::n_fits] for fit_index in range(n_fits)],
        )

    @property
    def best(self) -> int:
        """The index of the first fit with the lowest final RMSE, rounded to ranking precision."""
        errors = [
            round(losses[-1].rmse or 0, defaults.RANK_DECIMALS)
            for losses in self.losses
        ]
        return errors.index(min(errors))

    def best_products(self, ratings: DataFrame) -> DataFrame:
        """Return each user's top product under the best fit, as ``user_id, product_id, score``.

        ``n_agree`` counts the fits that recommend the same product, including the best fit.
        """

        def get_top_products(fit_index: int) -> DataFrame:
            top_products = best_product(self.models[fit_index], ratings)
            return (
                top_products
                if fit_index == self.best
                else top_products.withColumn("score", lit(None))
            )

        results = parallel_map(
            ratings.sparkSession, get_top_products, range(len(self.models))
        )
        agreement_counts = (
            reduce(DataFrame.union, results)
            .groupBy("user_id", "product_id")
            .agg(F.max("score").alias("score"), count("*").cast("int").alias("n_agree"))
        )
        return agreement_counts.filter("score IS NOT NULL")
