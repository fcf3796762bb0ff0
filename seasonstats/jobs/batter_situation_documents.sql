-- Batters' situational splits with their family.
SELECT
    concat_ws('_', player_id, season, category, 'situation') AS id,
    'situation' AS data_type,
    player_id, season, category,
    CASE
        WHEN contains(category, '-') THEN '볼카운트'
        WHEN contains(category, '회') OR contains(category, '연장') THEN '이닝'
        WHEN contains(category, '투수') THEN '투수유형'
        WHEN contains(category, '아웃') THEN '아웃카운트'
        WHEN contains(category, '타자') THEN '타순'
        ELSE '주자상황'
    END AS super_category,
    ab, h, hr, bb, so
FROM batter_situation
QUALIFY row_number() OVER (PARTITION BY player_id, season, category ORDER BY loaded_at DESC) = 1
