WITH scored AS (FROM ${z_score})
SELECT * FROM ${status_labels}
