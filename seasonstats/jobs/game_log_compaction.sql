-- The batters' game log before and after its copies are removed.
SELECT
    year(game_date)::INT AS season,
    sum(copies)::BIGINT AS rows_in,
    count(*) AS rows_out,
    count(DISTINCT player_id) AS players,
    sum(coalesce(h, 0))::BIGINT AS hits,
    max(length(note))::INT AS longest_note
FROM (SELECT *, count(*) AS copies FROM batter_daily GROUP BY ALL)
GROUP BY ALL
