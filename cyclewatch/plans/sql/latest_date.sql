SELECT economy_id, max(observation_date) AS anchor_date FROM ${require_anchor} GROUP BY economy_id
