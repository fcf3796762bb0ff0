-- Batters' spells of activity once the stream has ended.
WITH lines AS (SELECT DISTINCT * FROM batter_daily WHERE game_date IS NOT NULL), gaps AS (
    SELECT *, game_date - lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date) AS gap
    FROM lines
), numbered AS (
    SELECT *, count(*) FILTER (gap > 10) OVER (PARTITION BY player_id ORDER BY game_date) AS spell
    FROM gaps
)
SELECT
    player_id,
    min(game_date) AS first_game,
    max(game_date) AS last_game,
    count(*) AS g,
    sum(coalesce(ab, 0))::BIGINT AS ab,
    sum(coalesce(h, 0))::BIGINT AS h
FROM numbered GROUP BY player_id, spell
