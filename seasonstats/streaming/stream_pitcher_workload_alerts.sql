-- Workload alerts once the stream has ended.
WITH lines AS (SELECT DISTINCT * FROM pitcher_daily WHERE game_date IS NOT NULL), periods AS (
    SELECT
        player_id, period_end,
        count(*) AS g,
        sum(round(3 * coalesce(ip, 0))::BIGINT)::BIGINT AS outs
    FROM (SELECT *, game_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS period_end FROM lines)
    GROUP BY ALL
)
SELECT *, CASE WHEN g < 4 THEN 'outs' WHEN outs < 45 THEN 'outings' ELSE 'both' END AS reason
FROM periods WHERE g >= 4 OR outs >= 45
