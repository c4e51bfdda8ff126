WITH lists AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END -> 'observations' AS list
    FROM source_responses
), checked AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(list) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
        WHEN json_array_length(list) = 0 THEN 'empty'
        WHEN list_distinct(json_type(list, '$[*]')) <> ['OBJECT'] THEN 'malformed'
        ELSE 'ok' END AS outcome
    FROM lists
), entries AS (
    SELECT *, unnest(CASE WHEN outcome = 'ok'
        THEN generate_series(1, json_array_length(list)::INT) ELSE [0] END)::INT AS position
    FROM checked
), raw_observations AS (
    SELECT response_id AS fetch_id, position AS seq, series_id, fetched_at,
        CASE WHEN outcome = 'ok' THEN list -> (position - 1) ->> 'date' END AS observation_date,
        CASE WHEN outcome = 'ok' THEN list -> (position - 1) ->> 'value' END AS value
    FROM entries
)
SELECT response_id, seq AS position, c.series_id, c.fetched_at, outcome, observation_date, value
FROM ${parsed_feed} JOIN checked c ON fetch_id = response_id
