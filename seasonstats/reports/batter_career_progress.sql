-- Batters' seasons with career-to-date totals.
WITH totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(hr, 0))::BIGINT AS hr
    FROM batter_daily WHERE game_date IS NOT NULL GROUP BY ALL
)
SELECT
    player_id, season,
    (row_number() OVER career)::INT AS season_no,
    lag(season) OVER career AS previous_season,
    g, ab, h, hr,
    (sum(g) OVER career)::BIGINT AS career_g,
    (sum(ab) OVER career)::BIGINT AS career_ab,
    (sum(h) OVER career)::BIGINT AS career_h,
    (sum(hr) OVER career)::BIGINT AS career_hr,
    hr - lag(hr) OVER career AS hr_change,
    career_h / nullif(career_ab, 0) AS career_avg
FROM totals WINDOW career AS (PARTITION BY player_id ORDER BY season)
