"""SQL fragments shared by the reference statements of the plans."""

# rating_log with one row per rating_id (copies of an id are identical).
LOG_CTE = """log AS (SELECT DISTINCT rating_id, from_user_id, to_user_id, rating, rated_at FROM rating_log)"""

# Current ratings: latest event per pair by (rated_at, rating_id), no
# self-ratings, withdrawn (null) ratings dropped.
CURRENT_CTE = LOG_CTE + """,
cur AS (
  SELECT from_user_id, to_user_id, rating, rated_at, rating_id FROM (
    SELECT *, row_number() OVER (PARTITION BY from_user_id, to_user_id
                                 ORDER BY rated_at DESC, rating_id DESC) AS rn
    FROM log WHERE from_user_id <> to_user_id) t
  WHERE rn = 1 AND rating IS NOT NULL)"""

# Accept edges of the current ratings.
EDGES_CTE = CURRENT_CTE + """,
edges AS (SELECT from_user_id AS src, to_user_id AS dst FROM cur WHERE rating >= 6)"""


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"
