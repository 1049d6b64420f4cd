"""DuckDB reference queries for document profiling and the stand-in embedder."""

# Unicode whitespace and line breaks, for use inside regex character classes.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
SEPARATOR_CHARS = r"\x1c-\x1f"
_LINE_BREAK_CHARS = r"\n-\r\x1c-\x1e\x{85}\x{2028}\x{2029}"


def embedding_sql(relation: str, text_column: str) -> str:
    """Build a query that adds the stand-in embedding of ``text_column`` as ``vector``."""
    return rf"""
    SELECT * EXCLUDE slots,
        CASE WHEN slots IS NOT NULL THEN list_transform(range(64), lambda element:
            (len(list_filter(slots, lambda slot: slot = element))
                - len(list_filter(slots, lambda slot: slot = element + 64)))::FLOAT) END AS vector
    FROM (
        SELECT *, list_transform(regexp_extract_all(lower({text_column}), '[\p{{L}}\p{{N}}]+'),
            lambda token: ('0x' || left(md5(token), 8))::BIGINT % 128) AS slots
        FROM {relation})"""


DOCUMENT_STATS = rf"""
    SELECT doc_id, length(page_content)::INT AS char_count,
        len(regexp_extract_all(page_content, '[^{WHITESPACE_CHARS}{SEPARATOR_CHARS}]+'))::INT AS word_count,
        (len(regexp_extract_all(page_content, '\r\n|[{_LINE_BREAK_CHARS}]'))
            + regexp_matches(page_content, '[^{_LINE_BREAK_CHARS}]\z')::INT)::INT AS line_count,
        left(page_content, 500) || '...' AS preview
    FROM kb_documents"""

DOCUMENT_OUTLINE = f"""
    SELECT doc_id, heading_no::INT AS heading_no,
        (length(line) - length(replace(line, '#', '')))::INT AS level,
        regexp_replace(trim(line, '#'), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') AS title
    FROM (
        SELECT doc_id, unnest(headings) AS line, generate_subscripts(headings, 1) AS heading_no
        FROM (
            SELECT doc_id,
                list_filter(string_split(page_content, chr(10)), lambda line: line LIKE '#%')
                    AS headings
            FROM kb_documents))
    WHERE heading_no <= 10"""

DOCUMENT_METADATA = """
    SELECT doc_id, collection_name, coalesce(metadata['source'], 'Unknown') AS source,
        metadata['title'] AS title, metadata['author'] AS author,
        metadata['created_at'] AS created_at, metadata['document_type'] AS document_type
    FROM kb_documents"""

QUESTION_EMBEDDINGS = f"""
    SELECT question_id, vector, len(vector)::INT AS dimension,
        CASE WHEN question IS NULL THEN 'no_text' END AS error
    FROM ({embedding_sql("kb_questions", "question")})"""
