"""DuckDB statements of what the second-source document jobs return."""

_TOKENS = "('NaN', 'NA', 'N/A')"


def _blank(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN {_TOKENS} THEN '' ELSE {c} END"


def _sentinel(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN -1 ELSE trunc({c})::INTEGER END"


ROLLUP_CREDITS_SQL = (
    "SELECT id, coalesce(string_agg(name, ', ' ORDER BY ord), '') AS actors, "
    "coalesce(string_agg(character, ', ' ORDER BY ord), '') AS characters, "
    "coalesce(string_agg(role, ', ' ORDER BY ord), '') AS actor_roles FROM credits GROUP BY id")

_CLEAN = (
    "SELECT t.id, " + _blank("t.title") + " AS title, " + _blank("t.type") + " AS type, "
    + _sentinel("t.runtime") + " AS runtime, " + _sentinel("t.release_year") + " AS release_year, "
    + _blank("regexp_replace(t.genres, '[\\[\\]'']', '', 'g')") + " AS genres, "
    "{actors} AS actors, {characters} AS characters, {roles} AS actor_roles, "
    + _blank("t.description") + " AS description FROM titles t LEFT JOIN (" + ROLLUP_CREDITS_SQL + ") c USING (id)")

_CLEAN_ALL = _CLEAN.format(actors=_blank("coalesce(c.actors, '')"), characters=_blank("coalesce(c.characters, '')"),
                           roles=_blank("coalesce(c.actor_roles, '')"))
_CLEAN_KEEP = _CLEAN.format(actors="coalesce(c.actors, '')", characters="coalesce(c.characters, '')",
                            roles="coalesce(c.actor_roles, '')")


def _first5(c: str) -> str:
    return f"array_to_string(string_split({c}, ', ')[1:5], ', ')"


BUILD_TITLE_DOCUMENTS_SQL = (
    "WITH d AS (SELECT * FROM (" + _CLEAN_ALL + ") WHERE title <> '' AND genres <> '' AND description <> '' "
    "AND actors <> ''), t AS (SELECT id, title, type, runtime, release_year, genres, " + _first5("actors")
    + " AS actors, " + _first5("characters") + " AS characters, actor_roles, description FROM d) "
    "SELECT *, 'Title: ' || title || '. Genres: ' || genres || '. Description: ' || description || "
    "'. Actors: ' || actors || '.' AS page_content FROM t")

JOIN_CREDITS_SQL = ("SELECT t.id, t.title, c.ord, c.name, c.character, c.role FROM titles t "
                    "LEFT JOIN credits c USING (id)")

JOIN_BACK_ROLLUP_SQL = ("SELECT t.id, t.title, coalesce(c.actors, '') AS actors, coalesce(c.characters, '') "
                        "AS characters, coalesce(c.actor_roles, '') AS actor_roles FROM titles t LEFT JOIN ("
                        + ROLLUP_CREDITS_SQL + ") c USING (id)")

BLANK_NULL_TOKENS_SQL = ("SELECT id, " + _blank("title") + " AS title, " + _blank("type") + " AS type, "
                         + _blank("description") + " AS description, " + _blank("genres") + " AS genres FROM titles")

FILL_SENTINELS_SQL = ("SELECT id, " + _sentinel("release_year") + " AS release_year, " + _sentinel("runtime")
                      + " AS runtime FROM titles")

CLEAN_LIST_LITERAL_SQL = "SELECT id, regexp_replace(genres, '[\\[\\]'']', '', 'g') AS genres FROM titles"

TRUNCATE_LIST_SQL = ("SELECT id, " + _first5("actors") + " AS actors, " + _first5("characters")
                     + " AS characters FROM (" + ROLLUP_CREDITS_SQL + ")")

FILTER_COMPLETE_SQL = ("SELECT id, title, genres, description, actors FROM (" + _CLEAN_KEEP + ") "
                       "WHERE title <> '' AND genres <> '' AND description <> '' AND actors <> ''")

RENDER_PAGE_CONTENT_SQL = ("SELECT id, 'Title: ' || title || '. Genres: ' || genres || '. Description: ' || "
                           "description || '. Actors: ' || " + _first5("actors") + " || '.' AS page_content FROM ("
                           + _CLEAN_KEEP + ")")

SELECT_RENAME_SQL = ("SELECT ord, id, name AS actors, character AS characters, role AS actor_roles "
                     "FROM credits")
