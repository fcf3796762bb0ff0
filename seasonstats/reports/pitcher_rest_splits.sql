-- Pitchers' seasons split by days of rest.
WITH lines AS (SELECT DISTINCT * FROM pitcher_daily WHERE game_date IS NOT NULL), rested AS (
    SELECT *, game_date - max(game_date) OVER earlier - 1 AS rest
    FROM lines
    WINDOW earlier AS (
        PARTITION BY player_id, year(game_date) ORDER BY game_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
), classes AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        CASE
            WHEN rest IS NULL THEN 'first'
            WHEN rest <= 1 THEN rest::VARCHAR
            WHEN rest <= 3 THEN '2-3'
            WHEN rest <= 5 THEN '4-5'
            ELSE '6+'
        END AS rest_class,
        count(*) AS g,
        sum(round(3 * coalesce(ip, 0))::BIGINT)::BIGINT AS outs,
        sum(coalesce(er, 0))::BIGINT AS er,
        sum(coalesce(so, 0))::BIGINT AS so
    FROM rested GROUP BY ALL
)
SELECT *, 27 * er / nullif(outs, 0) AS era FROM classes
