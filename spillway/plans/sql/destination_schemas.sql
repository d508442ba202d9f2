-- Each catalog table's destination text and its columns, types and required columns in position order.
WITH c AS (
  SELECT DISTINCT table_id, position, column_name, data_type, is_required FROM dest_columns
)
SELECT t.table_id,
       t.project || ':' || t.dataset || '.' || t.table_name AS destination,
       coalesce(list(c.column_name ORDER BY c.position) FILTER (WHERE c.column_name IS NOT NULL), []) AS column_names,
       coalesce(list(c.data_type ORDER BY c.position) FILTER (WHERE c.column_name IS NOT NULL), []) AS data_types,
       coalesce(list(c.column_name ORDER BY c.position) FILTER (WHERE c.is_required), []) AS required
FROM dest_tables t LEFT JOIN c USING (table_id)
GROUP BY t.table_id, t.project, t.dataset, t.table_name
