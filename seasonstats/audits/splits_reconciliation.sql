-- Each family of splits against the game log.
WITH splits AS (
    SELECT * FROM batter_situation
    QUALIFY row_number() OVER (PARTITION BY player_id, season, category ORDER BY loaded_at DESC) = 1
), families AS (
    SELECT
        player_id, season,
        CASE
            WHEN contains(category, '-') THEN '볼카운트'
            WHEN contains(category, '회') OR contains(category, '연장') THEN '이닝'
            WHEN contains(category, '투수') THEN '투수유형'
            WHEN contains(category, '아웃') THEN '아웃카운트'
            WHEN contains(category, '타자') THEN '타순'
            ELSE '주자상황'
        END AS family,
        count(*) AS categories,
        sum(coalesce(ab, 0))::BIGINT AS split_ab,
        sum(coalesce(h, 0))::BIGINT AS split_h
    FROM splits GROUP BY ALL
), totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h
    FROM (SELECT DISTINCT * FROM batter_daily) WHERE game_date IS NOT NULL GROUP BY ALL
)
SELECT
    families.*,
    ab AS log_ab,
    h AS log_h,
    CASE
        WHEN g IS NULL THEN 'no_games'
        WHEN ab = split_ab AND h = split_h THEN 'equal'
        ELSE 'differs'
    END AS status
FROM families LEFT JOIN totals USING (player_id, season)
