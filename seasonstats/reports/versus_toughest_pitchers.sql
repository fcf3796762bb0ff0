-- The three pitchers who held each batter lowest.
WITH matchups AS (
    SELECT * FROM versus
    QUALIFY row_number()
        OVER (PARTITION BY pitcher_id, batter_id, season ORDER BY loaded_at DESC) = 1
), careers AS (
    SELECT
        batter_id, pitcher_id,
        first(pitcher ORDER BY season DESC) AS pitcher,
        count(*) AS seasons,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(so, 0))::BIGINT AS so
    FROM matchups GROUP BY ALL
)
SELECT
    batter_id,
    row_number() OVER (PARTITION BY batter_id ORDER BY h / ab, ab DESC, pitcher_id)::INT AS place,
    pitcher_id, pitcher, seasons, ab, h, so,
    h / ab AS avg
FROM careers WHERE ab >= 10
QUALIFY place <= 3
