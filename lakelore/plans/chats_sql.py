"""DuckDB reference queries for the chat memory views."""

MESSAGES = """
    SELECT DISTINCT session_id, turn, role, coalesce(content, '') AS said FROM chat_messages"""

CONVERSATION_HISTORY = f"""
    SELECT session_id, turn, role, count(*) OVER earlier AS history_count,
        coalesce(string_agg(role || ': ' || said, chr(10)) OVER earlier, '') AS history
    FROM ({MESSAGES})
    WINDOW earlier AS (
        PARTITION BY session_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

RECENT_MESSAGES = f"""
    SELECT session_id, (row_number() OVER (PARTITION BY session_id ORDER BY turn))::INT AS position,
        turn, role, left(said, 100) || '...' AS preview
    FROM (
        SELECT * FROM ({MESSAGES})
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY turn DESC) <= 6)"""
