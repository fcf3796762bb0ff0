-- Weekly batting lines once the stream has ended.
WITH lines AS (SELECT DISTINCT * FROM batter_daily WHERE game_date IS NOT NULL), weeks AS (
    SELECT
        player_id,
        date_trunc('week', game_date)::DATE AS week_start,
        count(*) AS g,
        sum(coalesce(pa, 0))::BIGINT AS pa,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(hr, 0))::BIGINT AS hr
    FROM lines WHERE loaded_at::DATE - game_date <= 14 GROUP BY ALL
)
SELECT *, h / nullif(ab, 0) AS avg FROM weeks
