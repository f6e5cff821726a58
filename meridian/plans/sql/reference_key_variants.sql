-- key: batch_id
SELECT batch_id, trace_number, CASE WHEN ltrim(trace_number, '0') = '' THEN trace_number ELSE ltrim(trace_number, '0') END AS stripped,
  ltrim(right(trace_number, 8), '0') AS last8, left(trace_number, 16) AS first16, left(trace_number, 8) AS first8,
  ltrim(replace(trace_number, ' ', ''), '0') AS nospace,
  CASE WHEN strpos(trace_number, '-') > 0 THEN substr(trace_number, strpos(trace_number, '-') + 1) ELSE trace_number END AS after_dash
FROM (SELECT DISTINCT batch_id, trace_number FROM remittances)
