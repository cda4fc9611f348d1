"""DuckDB statements of what the enrichment jobs return."""

from marquee.plans.sql_parts import WIDE

_FIELDS = (("Plot", "plot"), ("Poster", "poster"), ("Director", "director"), ("Writer", "writer"),
           ("Actors", "actors"), ("Producer", "producer"), ("imdbRating", "imdb_rating"),
           ("imdbVotes", "imdb_votes"), ("Metascore", "metascore"), ("Language", "language"))

_OK = ("(CASE WHEN coalesce(json_valid(body), false) THEN coalesce(json_type(body::JSON) = 'OBJECT' "
       "AND json_type(body::JSON, '$.Response') = 'VARCHAR' AND body::JSON->>'$.Response' = 'True', false) "
       "ELSE false END)")


def _field(key: str) -> str:
    return (f"CASE WHEN NOT ({_OK}) THEN NULL WHEN json_type(body::JSON, '$.{key}') IS NULL THEN 'N/A' "
            f"ELSE body::JSON->>'$.{key}' END")


PARSE_DETAILS_JSON_SQL = ("SELECT tconst, fetched_at, " + _OK + " AS ok, "
                          + ", ".join(f"{_field(k)} AS {n}" for k, n in _FIELDS) + " FROM detail_responses")

_OVERVIEW = ("CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN CASE "
             "WHEN json_type(body::JSON, '$.movie_results') = 'ARRAY' "
             "AND json_type(body::JSON, '$.movie_results[0].overview') = 'VARCHAR' "
             "THEN body::JSON->>'$.movie_results[0].overview' END END")

PARSE_OVERVIEW_JSON_SQL = "SELECT tconst, fetched_at, status, " + _OVERVIEW + " AS overview FROM overview_responses"

_BEST_OVERVIEW = ("SELECT tconst, arg_min(overview, (fetched_at, overview)) AS overview FROM ("
                  + PARSE_OVERVIEW_JSON_SQL + ") WHERE overview IS NOT NULL AND overview <> '' GROUP BY tconst")

BACKFILL_DESCRIPTIONS_SQL = ("SELECT w.tconst, o.overview AS description FROM (" + WIDE + ") w LEFT JOIN ("
                             + _BEST_OVERVIEW + ") o USING (tconst)")

SELECT_MISSING_SQL = ("SELECT w.tconst, w.primaryTitle FROM (" + WIDE + ") w LEFT JOIN (" + _BEST_OVERVIEW
                      + ") o USING (tconst) WHERE o.overview IS NULL")

_BEST_DETAILS = ("SELECT DISTINCT ON (tconst) * FROM (" + PARSE_DETAILS_JSON_SQL + ") WHERE ok "
                 "AND tconst IS NOT NULL AND tconst <> '' ORDER BY tconst, fetched_at DESC")

ENRICH_DETAILS_SQL = ("SELECT w.tconst, " + ", ".join(f"d.{n} AS detail_{n}" for _, n in _FIELDS)
                      + " FROM (" + WIDE + ") w LEFT JOIN (" + _BEST_DETAILS + ") d USING (tconst)")
