WITH readings AS (FROM ${loaded_observations}), described AS (FROM ${loaded_metadata}),
later AS (
    WITH observations AS (FROM readings), series_metadata AS (FROM described) FROM ${publish_display_tables}
)
SELECT sheet, row_key, column_name,
    CASE WHEN earlier.cell IS NULL THEN 'added' WHEN later.cell IS NULL THEN 'removed' ELSE 'changed' END AS change,
    earlier.cell AS old_cell, later.cell AS new_cell
FROM ${publish_display_tables} earlier FULL JOIN later USING (sheet, row_key, column_name)
WHERE earlier.cell IS DISTINCT FROM later.cell
