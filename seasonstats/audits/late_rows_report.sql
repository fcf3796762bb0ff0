-- How many days after the game its lines land.
WITH lines AS (
    SELECT 'batter_daily' AS source, game_date, loaded_at FROM batter_daily
    UNION ALL
    SELECT 'pitcher_daily', game_date, loaded_at FROM pitcher_daily
), delays AS (
    SELECT *, year(game_date)::INT AS season, (loaded_at::DATE - game_date)::INT AS delay
    FROM lines WHERE game_date IS NOT NULL
)
SELECT
    source, season,
    count(*) AS total,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay = 0) AS same_day,
    count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week,
    count(*) FILTER (delay BETWEEN 8 AND 30) AS within_month,
    count(*) FILTER (delay > 30) AS later,
    count(*) FILTER (year(loaded_at) > season) AS next_year,
    max(delay) AS max_delay,
    list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay
FROM delays GROUP BY source, season
