-- The fields that each refetch of a fielding record altered.
WITH fields AS (
    SELECT
        player_id, season, pos, loaded_at,
        unnest(['g', 'ip', 'po', 'assists', 'errors', 'sb', 'cs']) AS field,
        unnest([g, ip, po, assists, errors, sb, cs]::DOUBLE[]) AS new_value
    FROM (SELECT DISTINCT * FROM fielding)
)
SELECT player_id, season, pos, loaded_at, field, lag(new_value) OVER history AS old_value, new_value
FROM fields
WINDOW history AS (PARTITION BY player_id, season, pos, field ORDER BY loaded_at)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
