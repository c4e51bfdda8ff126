SELECT seq, series_id, value_text,
    CASE WHEN NOT missing AND isfinite(try_cast(value_text AS DOUBLE))
        THEN try_cast(value_text AS DOUBLE) END AS number
FROM ${parsed_feed}
