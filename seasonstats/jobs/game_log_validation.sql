-- The batters' lines that break a rule, with the first rule broken.
SELECT
    player_id, game_date, loaded_at,
    CASE
        WHEN game_date IS NULL THEN 'no_date'
        WHEN pa IS NULL OR ab IS NULL OR h IS NULL THEN 'missing_count'
        WHEN list_min([pa, ab, r, h, doubles, triples, hr, rbi, bb, hbp, so, gdp]) < 0
            THEN 'negative_count'
        WHEN h > ab THEN 'hits_over_ab'
        WHEN ab > pa THEN 'ab_over_pa'
        WHEN list_sum([doubles, triples, hr, 0]) > h THEN 'extra_bases_over_hits'
        WHEN game_date > loaded_at::DATE THEN 'future_date'
    END AS reason,
    count(*) AS copies
FROM batter_daily WHERE reason IS NOT NULL GROUP BY ALL
