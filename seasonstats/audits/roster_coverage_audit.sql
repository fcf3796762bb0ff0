-- Batters who have games in 2025 or a line on the roster, but not both.
WITH listed AS (
    SELECT DISTINCT regexp_extract(line_text, '[0-9]+')::BIGINT AS player_id
    FROM batter_roster
    WHERE line_no <> 1
        AND regexp_full_match(split_part(line_text, ',', 1), ' *([0-9]{1,18}|"[0-9]{1,18}") *')
), active AS (
    SELECT player_id, count(*) AS g, max(game_date) AS last_game
    FROM batter_daily WHERE year(game_date) = 2025 GROUP BY player_id
)
SELECT player_id, 'unlisted' AS status, g, last_game FROM active ANTI JOIN listed USING (player_id)
UNION ALL
SELECT player_id, 'idle', 0, NULL FROM listed ANTI JOIN active USING (player_id)
