"""DuckDB SQL reference queries for the jobs in ``plans.similarity``."""

from tastegrid.plans import inputs_sql as sql

UNDIRECTED_EDGES_SELECT = """SELECT user_id AS user_a, neighbor_id AS user_b, similarity, n_common
    FROM edges WHERE user_id < neighbor_id"""

TRANSPOSED_RATINGS_CTES = f"""{sql.latest("by_user", "ratings")},
    known AS (SELECT product_id AS user_id, user_id AS product_id, rating FROM by_user)"""

USER_GRAPH = sql.build_query(
    sql.CURRENT_RATINGS_CTE, sql.edges(), UNDIRECTED_EDGES_SELECT
)

DIRECTED_USER_GRAPH = sql.build_query(
    sql.CURRENT_RATINGS_CTE, sql.edges(), "FROM edges"
)

GRAPH_SIZE_BY_OVERLAP = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.edges(),
    """SELECT min_common, count(user_id) // 2 AS n_edges, count(DISTINCT user_id) AS n_users
    FROM edges RIGHT JOIN (SELECT unnest([10, 15, 20, 40]) AS min_common) ON n_common >= min_common
    GROUP BY min_common""",
)

SHARED_RATINGS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.edges(),
    """pairs AS (
        SELECT a.user_id AS user_a, b.user_id AS user_b,
               list_sort(list({'id': a.product_id, 'a': a.rating, 'b': b.rating})) AS shared
        FROM active a JOIN active b ON a.product_id = b.product_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id HAVING count(*) >= 10)""",
    """SELECT user_a, user_b, [s.id FOR s IN shared] AS product_ids,
           [s.a FOR s IN shared] AS ratings_a, [s.b FOR s IN shared] AS ratings_b
    FROM pairs""",
)

USER_NEIGHBORS = sql.build_query(
    sql.CURRENT_RATINGS_CTE, sql.NEIGHBORHOOD_CTES, "FROM neighbors"
)

CENTERED_NEIGHBORS = sql.build_query(
    sql.latest("raw", "ratings"),
    """known AS (
        SELECT user_id, product_id, rating - avg(rating) OVER (PARTITION BY user_id) AS rating
        FROM raw)""",
    sql.edges(min_norm=1e-9),
    sql.neighbors(),
    "FROM neighbors",
)

PRODUCT_NEIGHBORS = sql.build_query(
    TRANSPOSED_RATINGS_CTES,
    sql.NEIGHBORHOOD_CTES,
    "SELECT user_id AS product_id, * EXCLUDE (user_id) FROM neighbors",
)

TASTE_COMMUNITIES = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.edges(),
    sql.neighbors(3),
    """links AS MATERIALIZED (
        SELECT user_id, neighbor_id FROM neighbors
        INTERSECT SELECT neighbor_id, user_id FROM neighbors)""",
    """reachable(user_id, other) AS (
        FROM links UNION
        SELECT r.user_id, l.neighbor_id FROM reachable r JOIN links l ON l.user_id = r.other)""",
    """SELECT user_id, min(other) AS component_id, count(*) AS component_size
    FROM reachable GROUP BY user_id""",
)

REFRESHED_EDGES = sql.build_query(
    sql.MERGED_RATINGS_CTES,
    sql.edges(),
    """touched AS (
        SELECT least(a.user_id, b.user_id) AS user_a, greatest(a.user_id, b.user_id) AS user_b
        FROM active a JOIN active b USING (product_id)
        WHERE a.rating IS DISTINCT FROM a.previous_rating)""",
    f"""SELECT now.*, before.similarity AS previous_similarity
    FROM ({UNDIRECTED_EDGES_SELECT}) now
    SEMI JOIN touched USING (user_a, user_b)
    LEFT JOIN ({USER_GRAPH}) before USING (user_a, user_b)""",
)
