-- Head-to-head results by throwing hand and hitting side.
WITH matchups AS (
    SELECT * FROM versus
    QUALIFY row_number()
        OVER (PARTITION BY pitcher_id, batter_id, season ORDER BY loaded_at DESC) = 1
), pitchers AS (
    SELECT player_id AS pitcher_id, year(game_date)::INT AS season, throwing
    FROM pitcher_daily WHERE throwing IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY pitcher_id, season ORDER BY count(*) DESC, throwing) = 1
), batters AS (
    SELECT player_id AS batter_id, year(game_date)::INT AS season, hitting
    FROM batter_daily WHERE hitting IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY batter_id, season ORDER BY count(*) DESC, hitting) = 1
), pairings AS (
    SELECT
        season, throwing, hitting,
        count(*) AS matchups,
        sum(coalesce(pa, 0))::BIGINT AS pa,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(so, 0))::BIGINT AS so
    FROM matchups
    LEFT JOIN pitchers USING (pitcher_id, season)
    LEFT JOIN batters USING (batter_id, season)
    GROUP BY ALL
)
SELECT *, h / nullif(ab, 0) AS avg, so / nullif(pa, 0) AS so_rate FROM pairings
