-- One search name per player.
WITH mentions (player_id, name) AS (
    SELECT player_id, player_name FROM batter_yearly
    UNION ALL SELECT player_id, player_name FROM pitcher_yearly
    UNION ALL SELECT pitcher_id, pitcher FROM versus
    UNION ALL SELECT batter_id, batter FROM versus
), counted AS (
    SELECT
        player_id,
        lower(nfc_normalize(trim(name, ' '))) AS form,
        count(*) AS uses,
        count(DISTINCT name) AS spellings
    FROM mentions WHERE form <> '' GROUP BY ALL
), players AS (
    SELECT
        player_id,
        first(form ORDER BY uses DESC, form) AS search_name,
        sum(spellings)::BIGINT AS spellings,
        count(*) AS forms
    FROM counted GROUP BY player_id
)
SELECT *, count(*) OVER (PARTITION BY search_name) - 1 AS namesakes FROM players
