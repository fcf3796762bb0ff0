-- Each batter's last thirty days as of every day played.
WITH lines AS (SELECT DISTINCT * FROM batter_daily WHERE game_date IS NOT NULL), form AS (
    SELECT DISTINCT
        player_id, game_date,
        count(*) OVER recent AS g,
        (sum(coalesce(COLUMNS('^(ab|h|doubles|triples|hr)$'), 0)) OVER recent)::BIGINT
    FROM lines
    WINDOW recent AS (PARTITION BY player_id ORDER BY game_date RANGE INTERVAL 29 DAYS PRECEDING)
)
SELECT
    player_id, game_date, g, ab, h, hr,
    h / nullif(ab, 0) AS avg,
    (h + doubles + 2 * triples + 3 * hr) / nullif(ab, 0) AS slg
FROM form
