-- What pitchers allowed to left-handed and right-handed batters.
WITH splits AS (
    SELECT * FROM pitcher_situation
    QUALIFY row_number() OVER (PARTITION BY player_id, season, category ORDER BY loaded_at DESC) = 1
), pitchers AS (
    SELECT
        player_id, season,
        coalesce(max(ab) FILTER (category = '좌타자'), 0)::BIGINT AS left_ab,
        coalesce(max(h) FILTER (category = '좌타자'), 0)::BIGINT AS left_h,
        coalesce(max(ab) FILTER (category = '우타자'), 0)::BIGINT AS right_ab,
        coalesce(max(h) FILTER (category = '우타자'), 0)::BIGINT AS right_h
    FROM splits WHERE category IN ('좌타자', '우타자') GROUP BY ALL
)
SELECT
    *,
    left_h / nullif(left_ab, 0) AS left_avg,
    right_h / nullif(right_ab, 0) AS right_avg,
    sum(left_h) OVER peers / nullif(sum(left_ab) OVER peers, 0) AS all_left_avg,
    sum(right_h) OVER peers / nullif(sum(right_ab) OVER peers, 0) AS all_right_avg,
    CASE sign(left_avg - right_avg) WHEN 1 THEN 'left' WHEN -1 THEN 'right' WHEN 0 THEN 'even' END
        AS weaker_side
FROM pitchers WINDOW peers AS (PARTITION BY season)
