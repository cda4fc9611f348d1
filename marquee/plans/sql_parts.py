"""Shared fragments of the DuckDB statements that state what the jobs return.

The statements are written against the landed tables registered as views
under their own names.  They are independent restatements of each rule,
used by the tests to check the Spark plans.
"""

# Unicode whitespace (White_Space plus the information separators) in RE2 syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"


def num(x: str) -> str:
    """Decimal number text read as DOUBLE, NULL otherwise."""
    return (f"(CASE WHEN regexp_full_match({x}, '{WS}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{WS}*') "
            f"THEN TRY_CAST(regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g') AS DOUBLE) END)")


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def nm(x: str) -> str:
    return f"NULLIF({x}, '\\N')"


ROLE_NAMES = ("actor", "actress", "director", "producer", "writer")

PIVOT = (
    "SELECT tconst, "
    + ", ".join(f"string_agg(nconst, ',' ORDER BY o) FILTER (WHERE category = '{r}' AND nconst IS NOT NULL "
                f"AND nconst <> '\\N') AS {r}" for r in ROLE_NAMES)
    + " FROM (SELECT tconst, category, nconst, min(ordering) AS o FROM title_principals "
      "WHERE category IN ('actor','actress','director','producer','writer') GROUP BY ALL) GROUP BY tconst")

RATINGS = ("SELECT DISTINCT ON (tconst) tconst, NULLIF(averageRating, '\\N') AS averageRating, "
           "NULLIF(numVotes, '\\N') AS numVotes FROM title_ratings")

WIDE = (
    "SELECT b.tconst, " + nm("b.titleType") + " AS titleType, " + nm("b.primaryTitle") + " AS primaryTitle, "
    + nm("b.originalTitle") + " AS originalTitle, CASE b.isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult, "
    + num("b.startYear") + " AS startYear, " + num("b.endYear") + " AS endYear, "
    + nm("b.runtimeMinutes") + " AS runtimeMinutes, " + nm("b.genres") + " AS genres, "
    + num("r.averageRating") + " AS averageRating, r.numVotes, p.actor, p.actress, p.director, p.producer, "
    "p.writer, b.line_no FROM title_basics b LEFT JOIN (" + RATINGS + ") r USING (tconst) "
    "LEFT JOIN (" + PIVOT + ") p USING (tconst)")

QUESTIONS = ("SELECT DISTINCT ON (conv_id, turn) conv_id, turn, content AS question, lower(content) AS q "
             "FROM chat_messages WHERE role = 'user' AND content IS NOT NULL")

LOOKUP = ("SELECT nconst, NULLIF(arg_max({'n': primaryName}, line_no).n, '\\N') AS primaryName "
          "FROM name_basics GROUP BY nconst")

VALID_VECTORS = (
    "SELECT id, arg_max(embedding, indexed_at) AS embedding, max(indexed_at) AS indexed_at FROM title_vectors "
    "WHERE embedding IS NOT NULL AND len(embedding) = 384 "
    "AND list_bool_and(list_transform(embedding, lambda x: NOT isnan(x) AND NOT isinf(x))) "
    "AND list_bool_or(list_transform(embedding, lambda x: x <> 0)) GROUP BY id")
