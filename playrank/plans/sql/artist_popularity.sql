-- Plays, listeners, first and last play per canonical artist.
WITH aliases AS (
WITH t AS (SELECT string_split(line, chr(9)) AS tok FROM alias_lines)
SELECT tok[1]::INTEGER AS alias_id, min(tok[2]::INTEGER) AS canonical_id
FROM t
WHERE len(tok) = 2
  AND regexp_full_match(tok[1], '[0-9]+') AND try_cast(tok[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[2], '[0-9]+') AND try_cast(tok[2] AS INTEGER) IS NOT NULL
GROUP BY 1
), plays AS (
  SELECT e.user_id, e.update_time, coalesce(a.canonical_id, e.artist_id) AS artist_id
  FROM (SELECT DISTINCT event_id, user_id, artist_id, update_time FROM play_events WHERE artist_id IS NOT NULL) e
  LEFT JOIN aliases a ON e.artist_id = a.alias_id
)
SELECT artist_id, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners,
       min(update_time) AS first_play, max(update_time) AS last_play
FROM plays GROUP BY 1
