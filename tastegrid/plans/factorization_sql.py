"""DuckDB reference queries for the ``plans.factorization`` jobs that need no matrix inversion."""

from tastegrid.plans import inputs_sql as sql

REGULARIZED_GRAM_MATRICES = sql.build_query(
    sql.FACTOR_CTES,
    "cells AS (SELECT (range // 15)::INT AS i, (range % 15)::INT AS j FROM range(15 * 15))",
    " UNION ALL ".join(
        f"""SELECT '{side}' AS side, i, j,
               coalesce(sum(features[i + 1] * features[j + 1]), 0)
               + if(i = j, 0.001 * count(features), 0) AS value
        FROM cells LEFT JOIN {side}_vectors ON true GROUP BY i, j"""
        for side in ("user", "product")
    ),
)
