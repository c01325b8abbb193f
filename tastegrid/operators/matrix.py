"""Sparse and dense representations of the user-product rating matrix."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastegrid.operators import ratings
from tastegrid.operators.ordering import collect_in_order, add_cumulative_offsets
from tastegrid.session import parallel_map


@dataclass(frozen=True)
class Axis:
    """Id-to-index mapping for the users or products: ``size`` rows of ``id, idx, first_seq``."""

    table: DataFrame
    size: int

    @classmethod
    def by_first_appearance(
        cls, log: DataFrame, key: str, order_col: str = "seq"
    ) -> "Axis":
        """Index the values of ``key`` from 0, in order of first appearance among the valid rows."""
        valid_ratings = ratings.filter_valid_ratings(log)
        first_seen = valid_ratings.groupBy(col(key).alias("id")).agg(
            F.min(order_col).alias("first_seq")
        )
        indexed, size = add_cumulative_offsets(
            first_seen, ["first_seq", "id"], name="idx"
        )
        return cls(indexed.select("id", "idx", "first_seq"), size)

    def named(self, side: str) -> DataFrame:
        """Return the mapping with the columns ``<side>_id, <side>_idx``."""
        return self.table.selectExpr(f"id AS {side}_id", f"idx AS {side}_idx")


@dataclass(frozen=True)
class DenseMatrix:
    """Dense ``rows`` of ``user_idx, cells``, with one entry per product and 0.0 where unrated."""

    rows: DataFrame
    n_users: int
    n_products: int

    def nonzero_cells(self) -> DataFrame:
        """Return the nonzero cells as ``user_no, product_no, rating``, with 1-based indices."""
        cells = self.rows.selectExpr(
            "user_idx", "posexplode(cells) AS (product_idx, rating)"
        )
        return cells.filter("rating != 0").selectExpr(
            "user_idx + 1 AS user_no", "product_idx + 1L AS product_no", "rating"
        )


@dataclass(frozen=True)
class SparseMatrix:
    """The latest ``ratings``, with the user and product index mappings."""

    ratings: DataFrame
    users: Axis
    products: Axis

    @classmethod
    def from_log(cls, log: DataFrame, order_col: str = "seq") -> "SparseMatrix":
        """Build the matrix, indexing ids by first appearance and keeping each cell's latest rating."""
        users, products = parallel_map(
            log.sparkSession,
            lambda key: Axis.by_first_appearance(log, key, order_col),
            ratings.RATING_KEYS,
        )
        return cls(ratings.get_latest_ratings(log, order_col), users, products)

    def cells(self) -> DataFrame:
        """Return ``user_idx, product_idx, rating`` for each rated cell."""
        return (
            self.ratings.join(self.users.named("user"), "user_id")
            .join(self.products.named("product"), "product_id")
            .select("user_idx", "product_idx", "rating")
        )

    def to_dense(self) -> DenseMatrix:
        """Convert to a dense matrix, filling unrated cells with zeros. Rows keep their ``user_id``."""
        n_products = self.products.size
        indexed_ratings = self.ratings.join(
            self.products.named("product"), "product_id"
        )
        sparse_rows = collect_in_order(
            indexed_ratings,
            ["user_id"],
            "product_idx",
            places="product_idx",
            ratings="rating",
        )
        # Emit each rating with the run of zeros before it, so a row takes time linear in its width.
        cells_expr = f"""concat(
            flatten(transform(ratings, (rating, i) -> array_append(
                array_repeat(0D, int(places[i] - coalesce(get(places, i - 1), -1) - 1)), rating))),
            array_repeat(0D, int({n_products} - 1 - element_at(places, -1)))) AS cells"""
        indexed_rows = sparse_rows.join(self.users.named("user"), "user_id")
        return DenseMatrix(
            indexed_rows.selectExpr("user_idx", "user_id", cells_expr),
            self.users.size,
            n_products,
        )
