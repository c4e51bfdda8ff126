WITH RECURSIVE growth AS (
    FROM ${dashboard_monthly} JOIN economies USING (economy_id) WHERE industrial_prod_yoy IS NOT NULL
), links AS (
    SELECT a.economy_id, b.economy_id AS partner
    FROM growth a JOIN growth b USING (bloc_id, observation_date)
    WHERE a.economy_id <> b.economy_id
    GROUP BY a.economy_id, b.economy_id
    HAVING count(*) >= 36 AND nullif(corr(a.industrial_prod_yoy, b.industrial_prod_yoy), 'nan') > 0.5
), reached AS (
    SELECT economy_id, economy_id AS other FROM economies
    UNION
    SELECT reached.economy_id, partner FROM reached JOIN links ON other = links.economy_id
)
SELECT economy_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.economy_id = reached.economy_id) AS n_links
FROM reached GROUP BY economy_id
