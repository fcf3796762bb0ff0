-- Split averages pulled toward the norm of their season and category.
WITH splits AS (
    SELECT * FROM batter_situation
    QUALIFY row_number() OVER (PARTITION BY player_id, season, category ORDER BY loaded_at DESC) = 1
), kept AS (
    SELECT *, h / ab AS raw_avg, sum(h) OVER peers / sum(ab) OVER peers AS norm
    FROM splits WHERE category IS NOT NULL AND ab > 0 AND h BETWEEN 0 AND ab
    WINDOW peers AS (PARTITION BY season, category)
), fitted AS (
    SELECT
        *,
        norm * (1 - norm) AS noise,
        sum(ab * (raw_avg - norm) ^ 2) OVER peers - count(*) OVER peers * noise AS excess,
        greatest(0, excess / sum(ab) OVER peers) AS spread
    FROM kept WINDOW peers AS (PARTITION BY season, category)
)
SELECT
    player_id, season, category, ab, raw_avg, norm,
    norm + if(spread = 0, 0, ab * spread / (ab * spread + noise)) * (raw_avg - norm) AS estimate
FROM fitted
