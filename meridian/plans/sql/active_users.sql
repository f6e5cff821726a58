-- key: market, month
WITH cal AS (
  SELECT player_id, market, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, first_deposit_at AT TIME ZONE 'UTC') AS DATE) AS ftd_day, CAST(d.day AS DATE) AS day
  FROM (SELECT *, GREATEST(CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, signup_at AT TIME ZONE 'UTC') AS DATE) - 1, DATE '2023-01-01') AS from_day FROM players WHERE NOT internal) p,
    LATERAL (SELECT UNNEST(generate_series(p.from_day, DATE '2024-12-31', INTERVAL 1 DAY)) AS day) d
  WHERE p.from_day <= DATE '2024-12-31'
), cash AS (
  SELECT market, player_id, day, COUNT(*) FILTER (WHERE type = 'deposit') AS deposits,
    COALESCE(SUM(amount) FILTER (WHERE type = 'deposit'), 0) AS deposit_amount,
    COUNT(*) FILTER (WHERE type = 'withdrawal') AS withdrawals,
    COALESCE(SUM(amount) FILTER (WHERE type = 'withdrawal'), 0) AS withdrawal_amount,
    COALESCE(SUM(amount) FILTER (WHERE type = 'correction'), 0) AS corrections
  FROM (SELECT *, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, CASE WHEN type = 'deposit' AND method = 'bank_transfer' THEN requested_at ELSE processed_at END AT TIME ZONE 'UTC') AS DATE) AS day
        FROM (SELECT DISTINCT * FROM wallet_transactions) WHERE lower(trim(status)) = 'approved')
  WHERE day IS NOT NULL GROUP BY 1, 2, 3
), game AS (
  SELECT market, player_id, day, COUNT(*) AS bets, SUM(stake) AS handle, SUM(bonus_stake) AS bonus_handle,
    SUM(COALESCE(win, CASE WHEN outcome = 'push' THEN stake END, 0)) AS wins, SUM(COALESCE(adjustment, 0)) AS adjustments
  FROM (SELECT *, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, played_at AT TIME ZONE 'UTC') AS DATE) AS day FROM (SELECT DISTINCT * FROM game_rounds) WHERE outcome IN ('won', 'lost', 'push'))
  GROUP BY 1, 2, 3
), fact AS (
  SELECT c.player_id, c.market, c.day,
    COALESCE(k.deposits, 0) AS deposits, COALESCE(k.deposit_amount, 0) AS deposit_amount,
    COALESCE(k.withdrawals, 0) AS withdrawals, COALESCE(k.withdrawal_amount, 0) AS withdrawal_amount,
    COALESCE(k.corrections, 0) AS corrections, COALESCE(g.bets, 0) AS bets, COALESCE(g.handle, 0) AS handle,
    COALESCE(g.bonus_handle, 0) AS bonus_handle, COALESCE(g.wins, 0) AS wins, COALESCE(g.adjustments, 0) AS adjustments,
    COALESCE(g.handle, 0) - COALESCE(g.wins, 0) + COALESCE(g.adjustments, 0) AS ggr,
    COALESCE(g.handle, 0) - COALESCE(g.wins, 0) + COALESCE(g.adjustments, 0) - COALESCE(g.bonus_handle, 0) AS ngr,
    COALESCE(k.deposit_amount, 0) - COALESCE(k.withdrawal_amount, 0) AS net_deposits,
    CASE WHEN c.day = c.ftd_day THEN 1 ELSE 0 END AS ftd
  FROM cal c LEFT JOIN cash k ON k.market = c.market AND k.player_id = c.player_id AND k.day = c.day
    LEFT JOIN game g ON g.market = c.market AND g.player_id = c.player_id AND g.day = c.day
), games AS (
  SELECT g.market, g.player_id, g.day, g.game_type FROM (
    SELECT DISTINCT market, player_id, game_type, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, played_at AT TIME ZONE 'UTC') AS DATE) AS day
    FROM (SELECT DISTINCT * FROM game_rounds) WHERE outcome IN ('won', 'lost', 'push')) g
  JOIN (SELECT DISTINCT market, player_id, day FROM cal) c ON c.market = g.market AND c.player_id = g.player_id AND c.day = g.day
), gd AS (
  SELECT market, date_trunc('month', day)::DATE AS month,
    COUNT(*) FILTER (WHERE game_type = 'sportsbook') AS sportsbook_days, COUNT(*) FILTER (WHERE game_type = 'casino') AS casino_days,
    COUNT(*) FILTER (WHERE game_type = 'poker') AS poker_days, COUNT(*) FILTER (WHERE game_type = 'bingo') AS bingo_days,
    COUNT(*) FILTER (WHERE game_type = 'virtual_sports') AS virtual_sports_days
  FROM games GROUP BY 1, 2
), m AS (
  SELECT market, date_trunc('month', day)::DATE AS month,
    COUNT(DISTINCT player_id) FILTER (WHERE deposits > 0) AS depositors,
    COUNT(DISTINCT player_id) FILTER (WHERE withdrawals > 0) AS withdrawers,
    COUNT(DISTINCT player_id) FILTER (WHERE bets > 0) AS bettors,
    COUNT(DISTINCT player_id) FILTER (WHERE bets > 0 OR deposits > 0) AS active
  FROM fact GROUP BY 1, 2
)
SELECT m.*, COALESCE(sportsbook_days, 0) AS sportsbook_days, COALESCE(casino_days, 0) AS casino_days,
  COALESCE(poker_days, 0) AS poker_days, COALESCE(bingo_days, 0) AS bingo_days,
  COALESCE(virtual_sports_days, 0) AS virtual_sports_days
FROM m LEFT JOIN gd ON gd.market = m.market AND gd.month = m.month
