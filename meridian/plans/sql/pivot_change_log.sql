-- key: opportunity_id, changed_at
WITH h AS (
  SELECT * FROM opportunity_history WHERE NOT deleted
    AND field IN ('stage', 'forecast_category', 'close_date', 'amount', 'arr', 'incremental_arr')
    AND (old_value IS NOT NULL OR new_value IS NOT NULL)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY opportunity_id, created_at, field ORDER BY id) AS first_n,
    row_number() OVER (PARTITION BY opportunity_id, created_at, field ORDER BY id DESC) AS last_n FROM h
), piv_text AS (
  SELECT opportunity_id, created_at AS changed_at,
    MAX(CASE WHEN field = 'stage' AND first_n = 1 THEN old_value END) AS old_stage,
    MAX(CASE WHEN field = 'stage' AND last_n = 1 THEN new_value END) AS new_stage,
    MAX(CASE WHEN field = 'forecast_category' AND first_n = 1 THEN old_value END) AS old_forecast,
    MAX(CASE WHEN field = 'forecast_category' AND last_n = 1 THEN new_value END) AS new_forecast,
    MAX(CASE WHEN field = 'close_date' AND first_n = 1 THEN old_value END) AS old_close_date,
    MAX(CASE WHEN field = 'close_date' AND last_n = 1 THEN new_value END) AS new_close_date,
    MAX(CASE WHEN field = 'amount' AND first_n = 1 THEN old_value END) AS old_amount,
    MAX(CASE WHEN field = 'amount' AND last_n = 1 THEN new_value END) AS new_amount,
    MAX(CASE WHEN field = 'arr' AND first_n = 1 THEN old_value END) AS old_arr,
    MAX(CASE WHEN field = 'arr' AND last_n = 1 THEN new_value END) AS new_arr,
    MAX(CASE WHEN field = 'incremental_arr' AND first_n = 1 THEN old_value END) AS old_incremental_arr,
    MAX(CASE WHEN field = 'incremental_arr' AND last_n = 1 THEN new_value END) AS new_incremental_arr
  FROM ranked GROUP BY 1, 2
), piv AS (
  SELECT opportunity_id, changed_at, old_stage, new_stage, old_forecast, new_forecast,
    try_strptime(old_close_date, '%Y-%m-%d')::DATE AS old_close_date, try_strptime(new_close_date, '%Y-%m-%d')::DATE AS new_close_date,
    TRY_CAST(replace(old_amount, ',', '') AS DECIMAL(18,2)) AS old_amount, TRY_CAST(replace(new_amount, ',', '') AS DECIMAL(18,2)) AS new_amount,
    TRY_CAST(replace(old_arr, ',', '') AS DECIMAL(18,2)) AS old_arr, TRY_CAST(replace(new_arr, ',', '') AS DECIMAL(18,2)) AS new_arr,
    TRY_CAST(replace(old_incremental_arr, ',', '') AS DECIMAL(18,2)) AS old_incremental_arr,
    TRY_CAST(replace(new_incremental_arr, ',', '') AS DECIMAL(18,2)) AS new_incremental_arr
  FROM piv_text
)
SELECT * FROM piv
