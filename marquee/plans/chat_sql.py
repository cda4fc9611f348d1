"""DuckDB statements of what the question and retrieval jobs return."""

from marquee.operators.answer import BLOCKED_PHRASES
from marquee.operators.intent import (FOLLOWUP_TERMS, GENRES, REC_TERMS, SPECIFIC_TERMS,
                                      TITLE_MARKERS)
from marquee.plans.sql_parts import QUESTIONS, VALID_VECTORS, WS, trim_ws


def _any(col: str, terms) -> str:
    return "(" + " OR ".join(f"contains({col}, '{t}')" for t in terms) + ")"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_FLAGS = ("SELECT *, " + _any("q", REC_TERMS) + " AS is_rec, " + _any("q", SPECIFIC_TERMS) + " AS is_specific "
          "FROM (" + QUESTIONS + ")")

CLASSIFY_INTENT_SQL = ("SELECT conv_id, turn, is_rec, is_specific, CASE WHEN is_specific THEN 5 ELSE 12 END AS k "
                       "FROM (" + _FLAGS + ")")

_after = " ".join(f"WHEN instr(q, '{m}') > 0 THEN substr(q, instr(q, '{m}') + {len(m)})" for m in TITLE_MARKERS)
_TITLED = ("SELECT *, CASE WHEN is_specific THEN " + trim_ws(
    "regexp_replace(" + trim_ws(f"(CASE {_after} END)") + f", '{WS}(movie|film)|[?.]', '', 'g')")
    + " END AS title FROM (" + _FLAGS + ")")

EXTRACT_TITLE_SQL = "SELECT conv_id, turn, title FROM (" + _TITLED + ")"

_genres = "[" + ", ".join(_lit(g) for g in GENRES) + "]"
_SEARCH = ("SELECT *, CASE WHEN is_rec AND len(list_filter(" + _genres + ", lambda g: contains(q, g))) > 0 "
           "THEN 'Good ' || array_to_string(list_filter(" + _genres + ", lambda g: contains(q, g)), ', ') || "
           "' movies with high ratings' WHEN NOT is_rec AND is_specific AND coalesce(title, '') <> '' THEN title "
           "ELSE question END AS search_text FROM (" + _TITLED + ")")

REWRITE_QUERY_SQL = "SELECT conv_id, turn, search_text FROM (" + _SEARCH + ")"

DETECT_FOLLOWUP_SQL = "SELECT conv_id, turn, " + _any("q", FOLLOWUP_TERMS) + " AS followup FROM (" + QUESTIONS + ")"

NORMALIZE_TEXT_SQL = ("SELECT conv_id, turn, regexp_replace(lower(content), '" + WS + "', '', 'g') AS norm "
                      "FROM (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages WHERE content IS NOT NULL)")

GUARD_LENGTH_SQL = ("SELECT conv_id, turn, length(question)::INTEGER AS n_chars, length(question) > 500 AS too_long "
                    "FROM (" + QUESTIONS + ")")


def _norm_py(s: str) -> str:
    return "".join(ch for ch in s.lower() if not ch.isspace())


_phrases = "[" + ", ".join(_lit(_norm_py(p)) for p in BLOCKED_PHRASES) + "]"
GUARD_BLOCKLIST_SQL = ("SELECT conv_id, turn, len(list_filter(" + _phrases + ", lambda p: contains("
                       "regexp_replace(q, '" + WS + "', '', 'g'), p))) > 0 AS blocked FROM (" + QUESTIONS + ")")


def hash_vector(text: str, dim: int = 384) -> str:
    buckets = (f"list_transform(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{Nd}}]+'), "
               f"lambda t: (('0x' || substr(md5(t), 1, 16))::UBIGINT % {dim})::INTEGER)")
    return f"list_transform(range({dim}), lambda i: len(list_filter({buckets}, lambda b: b = i))::FLOAT)"


HASH_EMBED_TEXT_SQL = "SELECT conv_id, turn, " + hash_vector("question") + " AS vector FROM (" + QUESTIONS + ")"

_TOP = (
    "WITH s AS (SELECT conv_id, turn, is_rec, is_specific, CASE WHEN is_specific THEN 5 ELSE 12 END AS k, "
    + hash_vector("search_text") + "::DOUBLE[] AS qv FROM (" + _SEARCH + ")), v AS (" + VALID_VECTORS + "), "
    "p AS (SELECT s.conv_id, s.turn, s.k, v.id, list_dot_product(s.qv, v.embedding::DOUBLE[]) / "
    "(sqrt(list_dot_product(s.qv, s.qv)) * sqrt(list_dot_product(v.embedding::DOUBLE[], v.embedding::DOUBLE[]))) "
    "AS score FROM s, v WHERE list_dot_product(s.qv, s.qv) > 0), "
    "top AS (SELECT conv_id, turn, rank::INTEGER AS rank, id, score FROM (SELECT *, row_number() OVER "
    "(PARTITION BY conv_id, turn ORDER BY score DESC, id) AS rank FROM p) WHERE rank <= k), "
    "f AS (SELECT * FROM top WHERE 1 - score <= 0.9), "
    "d AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY conv_id, turn, id ORDER BY rank) = 1), "
    "c AS (SELECT d.conv_id, d.turn, row_number() OVER (PARTITION BY d.conv_id, d.turn ORDER BY rank)::INTEGER "
    "AS pos, d.id, d.score, CASE WHEN s.is_specific THEN 1 WHEN s.is_rec THEN 4 ELSE 1000 END AS cap "
    "FROM d JOIN s USING (conv_id, turn)), "
    "kept AS (SELECT conv_id, turn, pos, id, score, (count(*) OVER (PARTITION BY conv_id, turn))::INTEGER AS n_kept "
    "FROM c WHERE pos <= cap) ")

COSINE_TOPK_SQL = _TOP + "SELECT * FROM top"
FILTER_SCORE_SQL = _TOP + "SELECT * FROM f"
DEDUPE_HITS_SQL = _TOP + "SELECT * FROM d"
CAP_HITS_SQL = _TOP + "SELECT * FROM kept"
EXTRACT_HIT_IDS_SQL = (_TOP + "SELECT conv_id, turn, list({'imdb_id': id} ORDER BY pos) "
                       "FILTER (WHERE id IS NOT NULL AND id <> '') AS hits FROM kept GROUP BY conv_id, turn")
RETRIEVE_SQL = (
    _TOP + ", ids AS (SELECT conv_id, turn, list(id ORDER BY pos) AS hit_ids FROM kept GROUP BY ALL) "
    "SELECT t.conv_id, t.turn, t.is_rec, t.is_specific, CASE WHEN t.is_specific THEN 5 ELSE 12 END AS k, t.title, "
    "t.search_text, coalesce(ids.hit_ids, []::VARCHAR[]) AS hit_ids, len(coalesce(ids.hit_ids, []))::INTEGER "
    "AS n_found, false AS index_error FROM (" + _SEARCH + ") t LEFT JOIN ids USING (conv_id, turn)")

ROUTE_STATUS_SQL = (
    "WITH g AS (SELECT q.conv_id, q.turn, length(q.question) > 500 AS too_long, b.blocked FROM (" + QUESTIONS
    + ") q JOIN (" + GUARD_BLOCKLIST_SQL + ") b USING (conv_id, turn)) "
    "SELECT conv_id, turn, CASE WHEN too_long THEN 'too_long' WHEN blocked THEN 'blocked' ELSE 'answered' END "
    "AS status, CASE WHEN too_long THEN 'Your input is too long. Please ask a concise question.' "
    "WHEN blocked THEN 'I cannot assist with that request.' END AS reply FROM g")


def _render_context_sql() -> str:
    from marquee.plans.index_sql import TYPED_METADATA_SQL
    nl = "chr(10)"

    def joined(c, default):
        return f"coalesce(array_to_string(t.{c}, ', '), '{default}')"
    card = (
        f"'**Title:** ' || coalesce(t.originalTitle, 'Unknown Title') || {nl} || '**Year:** ' || "
        f"coalesce(t.startYear::VARCHAR, 'Unknown') || {nl} || '**IMDb ID:** ' || coalesce(t.tconst, k.id) || {nl} || "
        f"'**IMDb Rating:** ' || coalesce(t.averageRating::VARCHAR, 'Not Rated') || {nl} || '**Duration:** ' || "
        f"coalesce(t.runtimeMinutes::VARCHAR, 'Unknown') || ' min' || {nl} || '**Genres:** ' || {joined('genres', 'Unknown')} "
        f"|| {nl} || {nl} || '**Synopsis:** ' || coalesce(t.description, 'No description available.') || {nl} || "
        f"'**Director:** ' || {joined('director', 'Unknown')} || {nl} || '**Writer:** ' || {joined('writer', 'Unknown')} "
        f"|| {nl} || '**Stars:** ' || coalesce(array_to_string(list_concat(t.actor, t.actress), ', '), 'Unknown') || {nl}")
    return (_TOP + ", t AS (" + TYPED_METADATA_SQL + "), cards AS (SELECT k.conv_id, k.turn, k.pos, " + card
            + " AS card FROM kept k LEFT JOIN t ON t.tconst = k.id) "
            "SELECT conv_id, turn, string_agg(card, " + nl + " || " + nl + " ORDER BY pos) || " + nl + " || " + nl
            + " || 'Always include the IMDb ID for each movie in the format (IMDb: tt######) when providing "
            "recommendations.' AS context FROM cards GROUP BY conv_id, turn")


RENDER_CONTEXT_SQL = _render_context_sql()

SERVICE_REPORT_SQL = (
    "WITH q AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages WHERE role = 'user' AND content IS NOT NULL), "
    "r AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages WHERE role = 'bot' AND content IS NOT NULL) "
    "SELECT date_trunc('hour', q.sent_at) AS hour, count(*) AS questions, count(*) FILTER (g.too_long) AS too_long, "
    "count(*) FILTER (b.blocked AND NOT g.too_long) AS blocked, count(*) FILTER (r.turn IS NULL) AS unanswered, "
    "avg(epoch_us(r.sent_at) - epoch_us(q.sent_at)) / 1e6 AS mean_wait "
    "FROM q JOIN (" + GUARD_LENGTH_SQL + ") g USING (conv_id, turn) JOIN (" + GUARD_BLOCKLIST_SQL + ") b USING (conv_id, turn) "
    "LEFT JOIN r ON r.conv_id = q.conv_id AND r.turn = q.turn + 1 GROUP BY 1")
