-- The rows of `scored` with the status that their z-score gives.
SELECT *, CASE
    WHEN z_score > 1.5 THEN 'Significantly Above Normal'
    WHEN z_score > 0.5 THEN 'Above Normal'
    WHEN z_score < -1.5 THEN 'Significantly Below Normal'
    WHEN z_score < -0.5 THEN 'Below Normal'
    ELSE 'Normal Range' END AS status
FROM scored
