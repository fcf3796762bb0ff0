-- Career head-to-head totals once the stream has ended.
WITH matchups AS (
    SELECT * FROM versus
    QUALIFY row_number()
        OVER (PARTITION BY pitcher_id, batter_id, season ORDER BY loaded_at DESC) = 1
), careers AS (
    SELECT
        pitcher_id, batter_id,
        count(*) AS seasons,
        max(season) AS last_season,
        sum(coalesce(pa, 0))::BIGINT AS pa,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(hr, 0))::BIGINT AS hr,
        sum(coalesce(bb, 0))::BIGINT AS bb,
        sum(coalesce(so, 0))::BIGINT AS so
    FROM matchups GROUP BY ALL
)
SELECT *, h / nullif(ab, 0) AS avg FROM careers
