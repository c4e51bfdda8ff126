WITH heights AS (
    SELECT economy_id, series_id, month_date, kind, value, if(kind = 'peak', value, -value) AS height,
        month_date BETWEEN min(month_date) OVER series + INTERVAL 6 MONTH
            AND max(month_date) OVER series - INTERVAL 6 MONTH AS inside,
        dense_rank() OVER (series ORDER BY month_date) AS place
    FROM ${monthly_means} JOIN series_catalog USING (series_id), unnest(['peak', 'trough']) kinds (kind)
    WHERE indicator IN ('GDP', 'INDPRO', 'PAYEMS')
    WINDOW series AS (PARTITION BY series_id)
), candidates AS (
    SELECT centre.* FROM heights centre JOIN heights other USING (series_id, kind)
    WHERE centre.inside
        AND (abs(date_diff('month', centre.month_date, other.month_date)) <= 6 OR abs(centre.place - other.place) = 1)
    GROUP BY ALL
    HAVING max(centre.height) > max(other.height) FILTER (other.month_date < centre.month_date)
        AND max(centre.height) >= max(other.height) FILTER (other.month_date > centre.month_date)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month_date)
        - row_number() OVER (PARTITION BY series_id, kind ORDER BY month_date) AS run
    FROM candidates
), standing AS (
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY series_id, kind, run ORDER BY height DESC, month_date) = 1
)
SELECT economy_id, series_id, month_date, kind, value,
    date_diff('month', lag(month_date) OVER history, month_date)::INT AS phase_months
FROM standing
WINDOW history AS (PARTITION BY series_id ORDER BY month_date)
