"""DuckDB reference queries for prompt rendering and the stub model's completions."""

from lakelore.plans.documents_sql import WHITESPACE_CHARS

_RENDERED = r"""
    SELECT *,
        CASE WHEN template IS NULL THEN 'no_template'
            WHEN list_count(pieces) < len(pieces) THEN 'missing_value' END AS render_error,
        CASE WHEN render_error IS NULL THEN coalesce(array_to_string(pieces, ''), '') END AS prompt
    FROM (
        SELECT DISTINCT ON (request_id) *,
            list_transform(regexp_extract_all(template, '(?s)\{\{|\}\}|\{\w+\}|.'), lambda piece:
                CASE WHEN length(piece) > 2 THEN input_values[piece[2:-2]] ELSE piece[1] END
            ) AS pieces
        FROM prompt_requests)"""

_COMPLETED = f"""
    SELECT *,
        CASE WHEN len(regexp_extract_all(prompt, '[^{WHITESPACE_CHARS}]+'))
                > coalesce(model_options.num_ctx, 4096) THEN 'context_overflow'
            ELSE render_error END AS failure,
        CASE WHEN failure IS NULL THEN sha256(prompt) END AS response
    FROM ({_RENDERED})"""

RENDERED_PROMPTS = (
    f"SELECT request_id, prompt, render_error AS error FROM ({_RENDERED})"
)

COMPLETIONS = f"""
    SELECT request_id, chain_name, coalesce(model_name, 'default') AS model_name, response,
        failure AS error
    FROM ({_COMPLETED})"""

SQL_DRAFTS = f"""
    SELECT request_id, input_values['table'] AS table_name,
        input_values['requirement'] AS requirement, prompt, response AS sql_text, failure AS error
    FROM ({_COMPLETED}) WHERE chain_name = 'sql_draft'"""

DRY_RUN_COMPLETIONS = f"SELECT *, 'stand-in' AS backend FROM ({COMPLETIONS})"
