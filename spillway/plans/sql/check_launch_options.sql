-- Launch validation: first failing check, resolved source and effective window.
WITH l AS (
  SELECT *, (topic IS NOT NULL AND topic <> '') AS t, (subscription IS NOT NULL AND subscription <> '') AS s
  FROM launch_options
), c AS (
  SELECT *, CASE WHEN t AND s THEN 'source_conflict' WHEN NOT t AND NOT s THEN 'source_missing'
                 WHEN format IS NOT NULL AND format <> 'json' THEN 'unsupported_format'
                 WHEN window_seconds < 1 THEN 'bad_window' END AS reason
  FROM l
)
SELECT job_name, reason IS NULL AS valid, reason,
       CASE WHEN t AND NOT s THEN 'topic' WHEN s AND NOT t THEN 'subscription' END AS source_kind,
       CASE WHEN t AND NOT s THEN topic WHEN s AND NOT t THEN subscription END AS source,
       CAST(CASE WHEN window_seconds IS NULL THEN 10 WHEN window_seconds >= 1 THEN window_seconds END AS INTEGER)
         AS effective_window,
       attached
FROM c
