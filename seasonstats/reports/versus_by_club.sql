-- Each batter against each club and against all the others.
WITH matchups AS (
    SELECT * FROM versus
    QUALIFY row_number()
        OVER (PARTITION BY pitcher_id, batter_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT
        batter_id, pitcher_team,
        count(DISTINCT pitcher_id) AS pitchers,
        sum(coalesce(pa, 0))::BIGINT AS pa,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(hr, 0))::BIGINT AS hr
    FROM matchups GROUP BY ALL
)
SELECT *, h / nullif(ab, 0) AS avg, sum(h) OVER rest / nullif(sum(ab) OVER rest, 0) AS other_avg
FROM clubs
WINDOW rest AS (
    PARTITION BY batter_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
