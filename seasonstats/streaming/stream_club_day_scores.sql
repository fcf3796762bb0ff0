-- What each club scored and conceded per day once both streams have ended.
WITH scored AS (
    SELECT
        opponent AS club,
        game_date,
        count(*) AS lines,
        sum(coalesce(r, 0))::BIGINT AS r,
        sum(coalesce(h, 0))::BIGINT AS h
    FROM (SELECT DISTINCT * FROM pitcher_daily) GROUP BY ALL
), conceded AS (
    SELECT
        opponent AS club,
        game_date,
        count(*) AS lines,
        sum(coalesce(r, 0))::BIGINT AS r,
        sum(coalesce(h, 0))::BIGINT AS h
    FROM (SELECT DISTINCT * FROM batter_daily) GROUP BY ALL
)
SELECT
    club, game_date,
    coalesce(scored.lines, 0) AS pitcher_rows,
    scored.r AS runs_for,
    scored.h AS hits_for,
    coalesce(conceded.lines, 0) AS batter_rows,
    conceded.r AS runs_against,
    conceded.h AS hits_against
FROM scored FULL JOIN conceded USING (club, game_date)
WHERE club IS NOT NULL AND game_date IS NOT NULL
