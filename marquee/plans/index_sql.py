"""DuckDB statements of what the vector index jobs return."""

from marquee.plans.enrich_sql import BACKFILL_DESCRIPTIONS_SQL
from marquee.plans.sql_parts import ROLE_NAMES, VALID_VECTORS, WIDE, num

UPSERT_VECTORS_SQL = VALID_VECTORS

ANTI_JOIN_INDEXED_SQL = ("SELECT w.tconst, w.primaryTitle FROM (" + WIDE + ") w WHERE w.tconst NOT IN "
                         "(SELECT id FROM (" + VALID_VECTORS + "))")

SIMILAR_TITLES_SQL = (
    "WITH v AS (" + VALID_VECTORS + "), p AS (SELECT a.id, b.id AS neighbor_id, "
    "list_dot_product(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) / "
    "(sqrt(list_dot_product(a.embedding::DOUBLE[], a.embedding::DOUBLE[])) * "
    "sqrt(list_dot_product(b.embedding::DOUBLE[], b.embedding::DOUBLE[]))) AS score "
    "FROM v a JOIN v b ON a.id <> b.id) "
    "SELECT id, rank, neighbor_id, score FROM (SELECT *, row_number() OVER (PARTITION BY id "
    "ORDER BY score DESC, neighbor_id) AS rank FROM p) WHERE rank <= 12")

_DESCRIBED = ("SELECT w.*, b.description FROM (" + WIDE + ") w JOIN (" + BACKFILL_DESCRIPTIONS_SQL
              + ") b USING (tconst)")


def _int(x: str, t: str) -> str:
    return f"TRY_CAST(trunc({x}) AS {t})"


_CHECKED = (
    "SELECT *, " + _int("startYear", "INTEGER") + " AS sy, " + _int("endYear", "INTEGER") + " AS ey, "
    + _int(num("runtimeMinutes"), "INTEGER") + " AS rt, " + _int(num("numVotes"), "BIGINT") + " AS nv FROM ("
    + _DESCRIBED + ")")

_GOOD = ("(startYear IS NULL OR sy IS NOT NULL) AND (endYear IS NULL OR ey IS NOT NULL) "
         "AND (runtimeMinutes IS NULL OR rt IS NOT NULL) AND (numVotes IS NULL OR nv IS NOT NULL)")

TYPED_METADATA_SQL = (
    "SELECT coalesce(tconst, 'Unknown') AS tconst, coalesce(primaryTitle, 'Unknown') AS primaryTitle, "
    "coalesce(originalTitle, 'Unknown') AS originalTitle, coalesce(isAdult, false) AS isAdult, "
    "coalesce(sy, 0) AS startYear, coalesce(ey, 0) AS endYear, coalesce(rt, 0) AS runtimeMinutes, "
    "coalesce(nv, 0) AS numVotes, coalesce(string_split(genres, ','), ['Unknown']) AS genres, "
    "coalesce(averageRating, 0.0) AS averageRating, "
    + ", ".join(f"coalesce(string_split({r}, ','), ['Unknown']) AS {r}" for r in ROLE_NAMES)
    + ", coalesce(description, 'No description available.') AS description FROM (" + _CHECKED + ") WHERE "
    + _GOOD)

EMBEDDING_TEXT_SQL = (
    "SELECT coalesce(tconst, 'Unknown') AS tconst, CASE WHEN description IS NOT NULL AND description <> '' "
    "THEN description ELSE coalesce(primaryTitle, 'Unknown') || ' (' || coalesce(sy, 0) || ')' END AS text "
    "FROM (" + _CHECKED + ") WHERE " + _GOOD)
