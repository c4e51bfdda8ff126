WITH typed AS (
    SELECT seq, fetch_id, fetched_at, series_id, observation_date AS date_text, value AS value_text,
        CASE WHEN regexp_full_match(observation_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            THEN try_cast(trim(observation_date, ' ') AS DATE) END AS day,
        coalesce(regexp_full_match(
            value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'), false) AS is_number,
        CASE WHEN is_number THEN try_cast(trim(value, ' ') AS DECIMAL(30, 4)) END AS number
    FROM raw_observations
)
SELECT seq, fetch_id, fetched_at, series_id, date_text, value_text, day AS observation_date,
    (CASE WHEN abs(number) < 100000000000 THEN number END)::DECIMAL(15, 4) AS value,
    NOT is_number AS missing,
    is_number AND value IS NULL AS oversized
FROM typed
