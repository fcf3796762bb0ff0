-- Each batter's best and worst situation per family.
WITH splits AS (
    SELECT * FROM batter_situation
    QUALIFY row_number() OVER (PARTITION BY player_id, season, category ORDER BY loaded_at DESC) = 1
)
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
    first(category ORDER BY h / ab DESC, ab DESC, category) AS best_category,
    first(category ORDER BY h / ab, ab DESC, category) AS worst_category,
    max(h / ab) AS best_avg,
    min(h / ab) AS worst_avg
FROM splits WHERE category IS NOT NULL AND h IS NOT NULL AND ab >= 10
GROUP BY ALL HAVING count(*) >= 2
