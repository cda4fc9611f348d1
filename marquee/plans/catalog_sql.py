"""DuckDB statements of what the catalog jobs return."""

from marquee.operators import linking
from marquee.plans.sql_parts import LOOKUP, PIVOT, RATINGS, ROLE_NAMES, WIDE, WS, nm, num, trim_ws

WIDE_CATALOG_SQL = WIDE

PIVOT_ROLES_SQL = PIVOT

DEDUPE_LOOKUP_SQL = LOOKUP

JOIN_RATINGS_SQL = ("SELECT b.tconst, b.primaryTitle, r.averageRating, r.numVotes FROM title_basics b "
                    "LEFT JOIN (" + RATINGS + ") r USING (tconst)")

JOIN_WIDE_CREDITS_SQL = ("SELECT b.tconst, r.averageRating, p.actor, p.actress, p.director, p.producer, p.writer "
                         "FROM title_basics b LEFT JOIN (" + RATINGS + ") r USING (tconst) "
                         "LEFT JOIN (" + PIVOT + ") p USING (tconst)")

COERCE_TYPES_SQL = ("SELECT tconst, CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult, "
                    + num("startYear") + " AS startYear, " + num("endYear") + " AS endYear, "
                    + "runtimeMinutes FROM title_basics")

NULLIFY_MARKER_SQL = ("SELECT tconst, " + ", ".join(
    f"CASE WHEN contains({c}, '\\N') THEN NULL ELSE {c} END AS {c}"
    for c in ("titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
              "runtimeMinutes", "genres")) + " FROM title_basics")

DROP_COLUMNS_SQL = "SELECT tconst, ordering, nconst, category FROM title_principals"

FILTER_CATEGORIES_SQL = ("SELECT * FROM title_principals WHERE category IN "
                         "('actor','actress','director','producer','writer')")

FILTER_MIN_YEAR_SQL = ("SELECT tconst, startYear, line_no FROM title_basics WHERE "
                       + num("startYear") + " >= 2010")

FILTER_TITLE_TYPE_SQL = "SELECT tconst, titleType, primaryTitle FROM title_basics WHERE titleType = 'movie'"

FIRST_N_SQL = ("SELECT tconst, line_no FROM (SELECT tconst, line_no, row_number() OVER (ORDER BY line_no) AS p "
               "FROM title_basics) WHERE p <= 500000")

BATCH_BY_COUNT_SQL = ("SELECT tconst, (row_number() OVER (ORDER BY line_no) - 1) // 1000 AS batch "
                      "FROM title_basics")

SPLIT_LIST_SQL = ("SELECT tconst, " + ", ".join(
    f"coalesce(string_split({c}, ','), ['Unknown']) AS {c}" for c in ("genres",) + ROLE_NAMES)
    + " FROM (" + WIDE + ")")

STRING_METADATA_SQL = (
    "SELECT b.tconst, coalesce(" + nm("b.primaryTitle") + ", '') AS title, coalesce(" + nm("b.originalTitle")
    + ", '') AS originalTitle, coalesce(" + nm("b.startYear") + ", '') AS startYear, coalesce(" + nm("b.genres")
    + ", '') AS genres, coalesce(r.averageRating, '') AS averageRating, coalesce(r.numVotes, '') AS numVotes, "
    + ", ".join(f"coalesce(p.{c}, '') AS {c}" for c in ROLE_NAMES)
    + " FROM title_basics b LEFT JOIN (" + RATINGS + ") r USING (tconst) LEFT JOIN (" + PIVOT + ") p USING (tconst)")

_RESOLVED = (
    "WITH w AS (" + WIDE + "), l AS (" + LOOKUP + "), e AS ("
    + " UNION ALL ".join(
        f"SELECT tconst, '{r}' AS role, unnest(string_split({r}, ',')) AS raw, "
        f"generate_subscripts(string_split({r}, ','), 1) AS pos FROM w WHERE {r} IS NOT NULL" for r in ROLE_NAMES)
    + "), n AS (SELECT e.tconst, e.role, e.pos, coalesce(l.primaryName, " + trim_ws("e.raw") + ") AS v "
    "FROM e LEFT JOIN l ON l.nconst = " + trim_ws("e.raw") + "), "
    "g AS (SELECT tconst, " + ", ".join(
        f"list(v ORDER BY pos) FILTER (WHERE role = '{r}') AS {r}" for r in ROLE_NAMES)
    + " FROM n GROUP BY tconst) ")

RESOLVE_ID_LISTS_SQL = (_RESOLVED + "SELECT w.tconst, " + ", ".join(f"g.{r}" for r in ROLE_NAMES)
                        + " FROM w LEFT JOIN g USING (tconst)")

NAME_RECENT_MOVIES_SQL = (
    _RESOLVED + ", m AS (SELECT * FROM w WHERE startYear >= 2010 AND titleType = 'movie' "
    "QUALIFY row_number() OVER (ORDER BY line_no) <= 500000) "
    "SELECT m.tconst, m.titleType, m.primaryTitle, m.originalTitle, m.isAdult, m.startYear, m.endYear, "
    "m.runtimeMinutes, m.genres, m.averageRating, m.numVotes, " + ", ".join(f"g.{r}" for r in ROLE_NAMES)
    + " FROM m LEFT JOIN g USING (tconst)")

_META_JSON = ("to_json(struct_pack(title := title, originalTitle := originalTitle, startYear := startYear, "
              "genres := genres, averageRating := averageRating, numVotes := numVotes, actor := actor, "
              "actress := actress, director := director, producer := producer, writer := writer))")

PAYLOAD_SIZE_SQL = (
    "WITH m AS (" + STRING_METADATA_SQL + "), s AS (SELECT tconst, 1536 + strlen(" + _META_JSON
    + "::VARCHAR) AS record_bytes FROM m) "
    "SELECT tconst, record_bytes, sum(record_bytes) OVER () / 1048576.0 AS total_mib FROM s")

MERGE_CATALOGS_SQL = linking.MERGE_CATALOGS_SQL.format(catalog=WIDE, space=WS)
