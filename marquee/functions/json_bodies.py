"""Parsing of landed lookup-service response bodies (JSON text columns).

Bodies may be null, empty, HTML error pages or truncated JSON.  Each body is
parsed once into a VARIANT column with ``try_parse_json``, which yields null
instead of failing, so a bad body simply gives no fields; every field is then
read from that column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten detail fields taken from a successful title-detail response, with
# the output column names used in the catalog.
DETAIL_FIELDS = (
    ("Plot", "plot"), ("Poster", "poster"), ("Director", "director"), ("Writer", "writer"),
    ("Actors", "actors"), ("Producer", "producer"), ("imdbRating", "imdb_rating"),
    ("imdbVotes", "imdb_votes"), ("Metascore", "metascore"), ("Language", "language"),
)
DETAIL_MISSING = "N/A"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_type(v: Column, path: str, type_prefix: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.variant_get(v, path, "variant"))
                      .startswith(type_prefix), F.lit(False))


def parsed_body(body: str | Column) -> Column:
    """The body as a VARIANT; null for anything that is not one JSON value.

    The parser stops behind the first value.  A mark put behind the body inside
    an array is the second of two elements only if nothing else follows the value.
    """
    both = F.try_parse_json(F.concat(F.lit("["), _c(body), F.lit(',"end"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == "end") & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def details_ok(v: str | Column) -> Column:
    """True when the parsed body is a JSON object whose Response is the string 'True'."""
    v = _c(v)
    return (_is_type(v, "$", "OBJECT") & _is_type(v, "$.Response", "STRING")
            & F.coalesce(F.variant_get(v, "$.Response", "string") == "True", F.lit(False)))


def parse_details(v: str | Column, prefix: str = "") -> dict[str, Column]:
    """``{ok, <ten fields>}`` from a parsed body: text of each field, 'N/A' when
    the key is absent; all ten null when the lookup did not succeed."""
    v = _c(v)
    ok = details_ok(v)
    cols = {f"{prefix}ok": ok}
    for key, name in DETAIL_FIELDS:
        path = f"$.{key}"
        present = F.variant_get(v, path, "variant").isNotNull()
        value = F.when(present, F.variant_get(v, path, "string")).otherwise(F.lit(DETAIL_MISSING))
        cols[f"{prefix}{name}"] = F.when(ok, value)
    return cols


def parse_overview(v: str | Column, status: str | Column) -> Column:
    """``movie_results[0].overview`` of a status-200 parsed body when it is a JSON
    string, kept as is (spaces and '' included); null otherwise."""
    v = _c(v)
    path = "$.movie_results[0].overview"
    return F.when((_c(status) == 200) & _is_type(v, "$.movie_results", "ARRAY")
                  & _is_type(v, path, "STRING"), F.variant_get(v, path, "string"))
