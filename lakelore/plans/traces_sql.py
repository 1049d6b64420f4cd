"""DuckDB SQL for the trace reports."""

from lakelore.plans.lake_sql import json_object_sql


def _token_count_sql(token_type: str) -> str:
    return f"try_cast(regexp_extract(attributes['llm.{token_type}_tokens'], '^[0-9]{{1,9}}$') AS BIGINT)"


SPANS = """
    SELECT DISTINCT ON (trace_id, span_id) *,
        CASE WHEN end_time >= start_time
            THEN date_diff('microsecond', start_time, end_time) / 1000 END AS duration
    FROM trace_spans"""

MODEL_REPLIES = f"""
    SELECT trace_id, span_id, attributes['llm.model'] AS model_name,
        CASE WHEN failure IS NULL THEN json_extract_string(body, 'response') END AS response,
        failure AS error
    FROM (
        SELECT *, {json_object_sql("attributes['http.body']")} AS body,
            attributes['http.status'] AS status,
            CASE WHEN status IS NULL THEN 'Connection error'
                WHEN status <> '200' THEN 'Error: ' || status
                WHEN json_type(body, 'response') IS DISTINCT FROM 'VARCHAR' THEN 'Bad reply'
                END AS failure
        FROM ({SPANS}) WHERE span_kind = 'LLM')"""

SPAN_LATENCIES = f"""
    SELECT project_name, span_kind, span_name, count(*) AS spans,
        count(*) FILTER (status_code = 'ERROR') AS errors, count(duration) AS timed_spans,
        avg(duration) AS mean_ms,
        list(duration ORDER BY duration NULLS LAST)[(count(duration) * 50 + 99) // 100] AS p50_ms,
        list(duration ORDER BY duration NULLS LAST)[(count(duration) * 95 + 99) // 100] AS p95_ms,
        max(duration) AS max_ms
    FROM ({SPANS}) GROUP BY project_name, span_kind, span_name"""

TOKEN_USAGE = f"""
    SELECT project_name, attributes['llm.model'] AS model_name, start_time::DATE AS day,
        count(*) AS calls, count(*) FILTER (status_code = 'ERROR') AS failed_calls,
        coalesce(sum(sent), 0)::BIGINT AS prompt_tokens,
        coalesce(sum(received), 0)::BIGINT AS completion_tokens,
        count(*) - count(sent + received) AS unmetered_calls
    FROM (
        SELECT *, {_token_count_sql("prompt")} AS sent, {_token_count_sql("completion")} AS received
        FROM ({SPANS}) WHERE span_kind = 'LLM')
    GROUP BY ALL"""

TRACE_SUMMARY = f"""
    WITH spans AS ({SPANS}),
    linked AS (
        SELECT child.*, child.parent_id IS NOT NULL AND parent.span_id IS NULL AS orphan
        FROM spans AS child LEFT JOIN spans AS parent
            ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_id)
    SELECT trace_id,
        CASE WHEN count(*) - count(parent_id) = 1
            THEN max(span_name) FILTER (parent_id IS NULL) END AS root_name,
        count(*) AS spans, count(*) FILTER (span_kind = 'LLM') AS llm_calls,
        count(*) FILTER (status_code = 'ERROR') AS errors, count(*) FILTER (orphan) AS orphans,
        min(start_time) AS started_at,
        date_diff('microsecond', min(start_time), max(end_time) FILTER (duration IS NOT NULL))
            / 1000 AS elapsed_ms,
        root_name IS NOT NULL AND orphans = 0 AND count(end_time) = count(*) AS complete
    FROM linked GROUP BY trace_id"""

SPAN_TREE = f"""
    WITH RECURSIVE spans AS ({SPANS}),
    walk AS (
        SELECT trace_id, span_id, [span_id] AS line, span_name AS path,
            CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'orphaned' END AS link
        FROM spans AS top
        WHERE NOT EXISTS (FROM spans WHERE trace_id = top.trace_id AND span_id = top.parent_id)
        UNION ALL
        SELECT child.trace_id, child.span_id, list_append(line, child.span_id),
            path || '/' || child.span_name, link
        FROM walk JOIN spans AS child
            ON child.trace_id = walk.trace_id AND child.parent_id = walk.span_id),
    below AS (
        SELECT trace_id, span_id, count(*) - 1 AS descendants
        FROM (SELECT trace_id, unnest(line) AS span_id FROM walk) GROUP BY ALL)
    SELECT trace_id, span_id, line[1] AS top_span_id, (len(line) - 1)::INT AS depth, path,
        descendants, coalesce(link, 'cycle') AS link
    FROM spans LEFT JOIN walk USING (trace_id, span_id) LEFT JOIN below USING (trace_id, span_id)"""

BOTTLENECKS = """
    WITH spans AS (
        SELECT DISTINCT trace_id, span_id, parent_id, project_name, span_kind, span_name,
            epoch_us(start_time) AS opens, epoch_us(end_time) AS closes,
            status_code IS NOT DISTINCT FROM 'ERROR' AS failed
        FROM trace_spans),
    nested AS (
        SELECT p.trace_id, p.span_id, c.failed,
            p.closes >= p.opens AND c.closes >= c.opens AS timed,
            greatest(p.opens, c.opens) AS opens, least(p.closes, c.closes) AS closes
        FROM spans p JOIN spans c
            ON c.trace_id = p.trace_id AND c.parent_id = p.span_id AND c.span_id <> p.span_id),
    added AS (
        SELECT trace_id, span_id, greatest(0, closes - greatest(opens, max(closes) OVER (
            PARTITION BY trace_id, span_id ORDER BY opens
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS covered
        FROM nested WHERE timed AND opens < closes),
    covers AS (SELECT trace_id, span_id, sum(covered) AS covered FROM added GROUP BY ALL),
    blames AS (SELECT trace_id, span_id, bool_or(failed) AS blamed FROM nested GROUP BY ALL),
    operations AS (
        SELECT project_name, span_kind, span_name,
            sum(if(closes >= opens, closes - opens, 0)) / 1000 AS total_ms,
            sum(if(closes >= opens, closes - opens - coalesce(covered, 0), 0)) / 1000 AS own_ms,
            count(*) FILTER (failed AND blamed IS NOT TRUE) AS error_origins,
            count(*) FILTER (failed AND blamed) AS inherited_errors
        FROM spans LEFT JOIN covers USING (trace_id, span_id)
            LEFT JOIN blames USING (trace_id, span_id)
        GROUP BY ALL)
    SELECT project_name, span_kind, span_name, total_ms, own_ms,
        own_ms / nullif(sum(own_ms) OVER (PARTITION BY project_name), 0) AS own_share,
        error_origins, inherited_errors
    FROM operations"""
