-- The longest and the closing hitting streak of each batter-season.
WITH lines AS (SELECT DISTINCT * FROM batter_daily WHERE game_date IS NOT NULL), numbered AS (
    SELECT
        player_id, game_date, h,
        year(game_date)::INT AS season,
        count(*) FILTER (coalesce(h, 0) <= 0 AND ab > 0)
            OVER (own ORDER BY game_date, loaded_at) AS hitless_so_far,
        count(*) FILTER (coalesce(h, 0) <= 0 AND ab > 0) OVER own AS hitless
    FROM lines WINDOW own AS (PARTITION BY player_id, year(game_date))
), runs AS (
    SELECT
        player_id, season, hitless_so_far, hitless,
        count(*) AS games,
        min(game_date) AS start_date,
        max(game_date) AS end_date
    FROM numbered WHERE h > 0 GROUP BY ALL
)
SELECT
    player_id, season, games AS longest, start_date, end_date,
    count(*) OVER own AS streaks,
    max(if(hitless_so_far = hitless, games, 0)) OVER own AS closing
FROM runs
WINDOW own AS (PARTITION BY player_id, season)
QUALIFY row_number() OVER (own ORDER BY games DESC, hitless_so_far) = 1
