-- Each pitcher's printed ERA at every month's end.
WITH days AS (
    SELECT player_id, year(game_date)::INT AS season, game_date, max(season_era) AS era
    FROM pitcher_daily WHERE game_date IS NOT NULL AND season_era IS NOT NULL GROUP BY ALL
), months AS (
    SELECT
        player_id, season,
        unnest(generate_series(month(min(game_date)), greatest(month(max(game_date)), 10))) AS m
    FROM days GROUP BY player_id, season
), snapshots AS (
    SELECT
        player_id, season,
        last_day(make_date(season, m, 1)) AS month_end,
        max(game_date) AS as_of,
        arg_max(era, game_date) AS era
    FROM months JOIN days USING (player_id, season) WHERE month(game_date) <= m GROUP BY ALL
)
SELECT *, (month_end - as_of)::INT AS idle_days FROM snapshots
