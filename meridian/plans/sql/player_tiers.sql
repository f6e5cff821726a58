-- key: player_id
SELECT player_id, market, CASE WHEN vip_level IS NOT NULL THEN LEAST(vip_level, 10) END AS capped_level, COALESCE(CASE WHEN vip_level IS NOT NULL THEN LEAST(vip_level, 10) END >= 5, false) AS vip,
  CASE WHEN COALESCE(CASE WHEN vip_level IS NOT NULL THEN LEAST(vip_level, 10) END >= 5, false) THEN 'VIP' ELSE 'Standard' END AS vip_class,
  (DATE '2024-12-31' - DATE '2019-01-01' + 1)::INT AS days_since_launch
FROM players WHERE NOT internal
