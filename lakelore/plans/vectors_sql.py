"""DuckDB SQL for the vector store contents and exact similarity search."""

from lakelore.plans.documents_sql import embedding_sql


def _count_elements_sql(vector: str, condition: str) -> str:
    return f"len(list_filter({vector}, lambda x: {condition}))"


VALIDATED_WRITES = f"""
    SELECT DISTINCT ON (write_id) *,
        CASE WHEN dimension IS NULL THEN 'unknown_collection'
            WHEN point_id IS NULL THEN 'missing_id'
            WHEN len(vector) IS DISTINCT FROM dimension THEN 'wrong_dimension'
            WHEN {_count_elements_sql("vector", "isfinite(x)")} < dimension THEN 'bad_values' END AS reason
    FROM point_upserts LEFT JOIN vector_collections USING (collection_name)"""

STORED_POINTS = f"""
    SELECT collection_name, point_id, write_id, vector, payload.text AS text
    FROM ({VALIDATED_WRITES}) WHERE reason IS NULL
    QUALIFY write_id = max(write_id) OVER (PARTITION BY collection_name, point_id)"""

COLLECTION_STATUS = f"""
    SELECT collection_name, register.dimension, count(write_id) AS writes,
        count(*) FILTER (reason = 'unknown_collection') AS unknown_collection,
        count(*) FILTER (reason = 'missing_id') AS missing_id,
        count(*) FILTER (reason = 'wrong_dimension') AS wrong_dimension,
        count(*) FILTER (reason = 'bad_values') AS bad_values,
        count(is_zero) AS points,
        count(write_id) - count(reason) - count(is_zero) AS overwritten,
        count(*) FILTER (is_zero) AS zero_vectors
    FROM vector_collections AS register
    FULL JOIN ({VALIDATED_WRITES}) USING (collection_name)
    LEFT JOIN (SELECT write_id, {_count_elements_sql("vector", "x <> 0")} = 0 AS is_zero FROM ({STORED_POINTS}))
        USING (write_id)
    GROUP BY ALL"""

REEMBEDDED_POINTS = f"""
    SELECT collection_name, point_id, dimension AS old_dimension, vector,
        CASE WHEN text IS NULL THEN 'no_text' END AS error
    FROM ({embedding_sql(f"(SELECT * EXCLUDE vector FROM ({STORED_POINTS}))", "text")})
    JOIN vector_collections USING (collection_name)"""

_HITS = f"""
    WITH requests AS MATERIALIZED (
        SELECT * FROM search_requests JOIN vector_collections USING (collection_name)
        WHERE len(query_vector) = dimension
            AND {_count_elements_sql("query_vector", "isfinite(x)")} = dimension
            AND {_count_elements_sql("query_vector", "x <> 0")} > 0),
    points AS MATERIALIZED (SELECT * FROM ({STORED_POINTS}) WHERE {_count_elements_sql("vector", "x <> 0")} > 0)
    SELECT search_id, point_id, text,
        round(list_cosine_similarity(query_vector::DOUBLE[], vector::DOUBLE[]), 6) AS score,
        (row_number() OVER (PARTITION BY search_id ORDER BY score DESC, point_id))::INT AS rank
    FROM requests JOIN points USING (collection_name)
    QUALIFY rank <= coalesce(top_k, 4)"""

SEARCH_HITS = f"SELECT search_id, rank, point_id, score FROM ({_HITS})"

SEARCH_CONTEXTS = f"""
    SELECT search_id, count(rank)::INT AS hit_count,
        coalesce(string_agg(text, chr(10) ORDER BY rank), '') AS context,
        length(context)::INT AS context_length
    FROM search_requests LEFT JOIN ({_HITS}) USING (search_id)
    GROUP BY search_id"""
