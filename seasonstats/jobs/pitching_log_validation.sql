-- Pitchers' lines that fail a rule, with the first rule that they fail.
WITH checked AS (
    SELECT
        player_id, game_date, loaded_at,
        CASE
            WHEN game_date IS NULL THEN 'no_date'
            WHEN ip + h + r + er IS NULL THEN 'missing_count'
            WHEN ip < 0 OR h < 0 OR hr < 0 OR bb < 0 OR hbp < 0 OR so < 0 OR r < 0 OR er < 0
                THEN 'negative_count'
            WHEN abs(3 * ip - round(3 * ip)) > 0.01 THEN 'ip_not_in_thirds'
            WHEN er > r THEN 'earned_over_runs'
            WHEN hr > h THEN 'home_runs_over_hits'
            WHEN res NOT IN ('승', '패', '세', '홀') THEN 'unknown_decision'
            WHEN game_date > loaded_at::DATE THEN 'future_date'
        END AS reason
    FROM pitcher_daily
)
SELECT *, count(*) AS copies FROM checked WHERE reason IS NOT NULL GROUP BY ALL
