"""Skew-aware joins for potentially hot keys, such as user or product ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from tastegrid.session import compute_task_count
from tastegrid.storage.scratch import materialize

# Target number of output rows per task for a join that fans out.
MAX_PAIRS_PER_TASK = 10_000_000
# Maximum 64-bit words in the ``flag_possible_matches`` bitmap, which also caps the rows broadcast.
SCREEN_WORDS = 2**19


@dataclass(frozen=True)
class SkewLimits:
    """Thresholds for large tables and hot products or users. They do not affect exact results."""

    bestseller_raters: int = 2_000
    long_history: int = 10_000
    rows_per_salt: int = 500
    # Maximum ratings in one hash table, whether it is broadcast or built by a task.
    hashed_ratings: int = 1_000_000
    task_pairs: int = MAX_PAIRS_PER_TASK


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a DataFrame aggregated by ``key``.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was
    just aggregated on the key needs no shuffle, so all rows of a hot key would land in one task.
    Materializing the aggregate first avoids this, and lets Spark decide whether to broadcast it.
    """
    return rows.join(materialize(aggregated, "keys"), key, how)


def materialize_distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct values of ``key``; see ``join_aggregate`` for the rationale."""
    return materialize(rows.select(key).distinct(), "keys")


def semi_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``others``."""
    return rows.join(materialize_distinct_keys(others, key), key, "left_semi").select(
        *rows.columns
    )


def flag_possible_matches(rows: DataFrame, others: DataFrame, *key: str) -> DataFrame:
    """Add ``may_match``, which is false only if the ``key`` does not occur in ``others``.

    ``rows`` is not shuffled: the keys of ``others`` are hashed into a bitmap of bounded size, which
    is broadcast. The false positive rate is about 3% per million keys.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    word_index = f"pmod(shiftright({hash_expr}, 6), {SCREEN_WORDS}) AS _word"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    keys = others.select(
        *(col(k).try_cast(rows.schema[k].dataType).alias(k) for k in key)
    )
    bitmap = materialize(
        keys.groupBy(expr(word_index)).agg(expr(f"bit_or({bit_mask}) AS _bits")), "keys"
    )
    joined = rows.selectExpr("*", word_index).join(broadcast(bitmap), "_word", "left")
    return joined.selectExpr(
        *rows.columns, f"(nvl(_bits, 0L) & {bit_mask}) != 0 AS may_match"
    )


def prefilter_by_bitmap(rows: DataFrame, others: DataFrame, *key: str) -> DataFrame:
    """Return a superset of ``semi_join`` without shuffling ``rows``; see ``flag_possible_matches``."""
    return (
        flag_possible_matches(rows, others, *key).filter("may_match").drop("may_match")
    )


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    key: str,
    rows_per_salt: int,
    task_pairs: int = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Inner join distinct ``rows`` with their many distinct ``partners``, balanced by output size.

    Spark detects skew from a join's input size, so it misses keys that are hot only after fan-out.
    Here both sides of a key are salted into buckets of about ``rows_per_salt`` rows, and bucket
    pairs are assigned to partitions round-robin. The partition count grows with the output size.
    """
    spark = rows.sparkSession
    sides = {"rows": rows, "partners": partners}
    row_counts, partner_counts = (
        sides[name].groupBy(key).agg(count("*").alias(name)) for name in sides
    )
    key_counts = materialize(row_counts.join(partner_counts, key), "keys")
    n_pairs = key_counts.selectExpr("nvl(sum(double(rows) * partners), 0)").first()[0]
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(compute_task_count(spark, n_pairs, task_pairs), n_shuffle_partitions)
    bucket_count_exprs = (
        f"ceil({name} / {rows_per_salt}) AS lots_of_{name}" for name in sides
    )
    hot_keys = key_counts.filter(
        f"greatest(rows, partners) > {rows_per_salt}"
    ).selectExpr(key, *bucket_count_exprs)
    hot_keys, salt_columns = materialize(hot_keys, "keys"), [
        "task",
        "salt_of_rows",
        "salt_of_partners",
    ]

    def salt_side(side: str, other_side: str) -> DataFrame:
        columns = sides[side].columns
        with_bucket_counts = (
            sides[side]
            .join(hot_keys, key, "left")
            .fillna(1, ["lots_of_rows", "lots_of_partners"])
        )
        salted = with_bucket_counts.selectExpr(
            "*",
            f"pmod(xxhash64({', '.join(columns)}), lots_of_{side}) AS salt_of_{side}",
            f"explode(sequence(0L, lots_of_{other_side} - 1)) AS salt_of_{other_side}",
        )
        round_robin_index = (
            f"hash({key}) + salt_of_rows * lots_of_partners + salt_of_partners"
        )
        salted = salted.withColumn(
            "task", expr(f"int(pmod({round_robin_index}, {n_tasks}))")
        )
        return salted.select(*columns, *salt_columns).repartitionById(n_tasks, "task")

    return (
        salt_side("rows", "partners")
        .join(salt_side("partners", "rows"), [key, *salt_columns])
        .drop(*salt_columns)
    )
