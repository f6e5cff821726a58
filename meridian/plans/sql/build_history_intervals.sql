-- key: opportunity_id, start_date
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
), o AS (SELECT * FROM opportunities WHERE NOT deleted),
seed AS (
  SELECT o.id AS opportunity_id, o.created_at - INTERVAL 1 SECOND AS ts, 0 AS ord,
    COALESCE((SELECT p.old_stage FROM piv p WHERE p.opportunity_id = o.id AND (p.old_stage IS NOT NULL OR p.new_stage IS NOT NULL) ORDER BY p.changed_at LIMIT 1), o.stage) AS stage, COALESCE((SELECT p.old_forecast FROM piv p WHERE p.opportunity_id = o.id AND (p.old_forecast IS NOT NULL OR p.new_forecast IS NOT NULL) ORDER BY p.changed_at LIMIT 1), o.forecast) AS forecast,
    COALESCE((SELECT p.old_close_date FROM piv p WHERE p.opportunity_id = o.id AND (p.old_close_date IS NOT NULL OR p.new_close_date IS NOT NULL) ORDER BY p.changed_at LIMIT 1), o.close_date) AS close_date, COALESCE((SELECT p.old_amount FROM piv p WHERE p.opportunity_id = o.id AND (p.old_amount IS NOT NULL OR p.new_amount IS NOT NULL) ORDER BY p.changed_at LIMIT 1), o.amount) AS amount,
    COALESCE((SELECT p.old_arr FROM piv p WHERE p.opportunity_id = o.id AND (p.old_arr IS NOT NULL OR p.new_arr IS NOT NULL) ORDER BY p.changed_at LIMIT 1), o.arr) AS arr, COALESCE((SELECT p.old_incremental_arr FROM piv p WHERE p.opportunity_id = o.id AND (p.old_incremental_arr IS NOT NULL OR p.new_incremental_arr IS NOT NULL) ORDER BY p.changed_at LIMIT 1), o.incremental_arr) AS incremental_arr
  FROM o
), changes AS (
  SELECT p.opportunity_id, p.changed_at, 1, p.new_stage, p.new_forecast, p.new_close_date, p.new_amount, p.new_arr,
    p.new_incremental_arr FROM piv p WHERE p.opportunity_id IN (SELECT id FROM o)
), rows AS (SELECT * FROM seed UNION ALL SELECT * FROM changes),
filled AS (
  SELECT opportunity_id, ts, ord, CAST(ts AS DATE) AS start_date,
    last_value(stage IGNORE NULLS) OVER w AS stage, last_value(forecast IGNORE NULLS) OVER w AS forecast,
    last_value(close_date IGNORE NULLS) OVER w AS close_date, last_value(amount IGNORE NULLS) OVER w AS amount,
    last_value(arr IGNORE NULLS) OVER w AS arr, last_value(incremental_arr IGNORE NULLS) OVER w AS incremental_arr
  FROM rows WINDOW w AS (PARTITION BY opportunity_id ORDER BY ts, ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id, start_date ORDER BY ts DESC, ord DESC) AS rn FROM filled)
  WHERE rn = 1
), intervals AS (
  SELECT opportunity_id, start_date,
    LEAST(COALESCE(lead(start_date) OVER (PARTITION BY opportunity_id ORDER BY start_date) - 1, DATE '2024-12-31'), DATE '2024-12-31') AS end_date,
    stage, forecast, close_date, amount, arr, incremental_arr
  FROM kept
)
SELECT * FROM intervals WHERE start_date <= DATE '2024-12-31'
