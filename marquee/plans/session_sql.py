"""DuckDB statements of what the transcript and session jobs return."""

CHAT_HISTORY_SQL = (
    "SELECT conv_id, list({'turn': turn, 'role': role, 'content': content} ORDER BY turn) AS messages, "
    "count(*)::INTEGER AS n_messages, max(turn)::INTEGER AS last_turn FROM "
    "(SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages) GROUP BY conv_id")

DELETE_SESSIONS_SQL = (
    "SELECT conv_id, turn, role FROM (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages) "
    "WHERE conv_id NOT IN (SELECT conv_id FROM session_events WHERE action = 'delete')")
