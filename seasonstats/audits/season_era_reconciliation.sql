-- Each pitcher-season's last printed ERA next to the one that its different lines give.
WITH lines AS (
    SELECT *, round(ip::VARCHAR::DECIMAL(38, 20), 3) AS innings
    FROM (SELECT DISTINCT * FROM pitcher_daily WHERE game_date IS NOT NULL)
), seasons AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        coalesce(sum(CASE innings - floor(innings)
            WHEN 0.1 THEN 3 * floor(innings) + 1
            WHEN 0.2 THEN 3 * floor(innings) + 2
            ELSE round(3 * innings)
        END), 0)::BIGINT AS outs,
        sum(coalesce(er, 0))::BIGINT AS er,
        max(game_date) AS last_game,
        first(season_era ORDER BY game_date DESC, season_era DESC NULLS LAST) AS printed_era
    FROM lines GROUP BY ALL
)
SELECT *, 27 * er / nullif(outs, 0) AS true_era, abs(printed_era - true_era) <= 0.0051 AS agrees
FROM seasons
