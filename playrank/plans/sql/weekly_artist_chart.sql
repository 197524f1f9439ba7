-- The 20 most played artists of each week, last week's rank and weeks in the chart so far.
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
), weekly AS (
  SELECT date_trunc('week', (update_time AT TIME ZONE 'UTC')::DATE)::DATE AS week, artist_id, count(*)::BIGINT AS plays
  FROM plays WHERE update_time IS NOT NULL GROUP BY 1, 2
), chart AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, artist_id)::INTEGER AS rank FROM weekly
  QUALIFY rank <= 20
), lines AS (
  SELECT line, strpos(line, chr(9)) AS p FROM artist_lines
), names AS (
  SELECT try_cast(substr(line, 1, p - 1) AS INTEGER) AS item,
         min(regexp_replace(regexp_replace(substr(line, p + 1), '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '')) AS name
  FROM lines WHERE p > 0 AND regexp_full_match(substr(line, 1, p - 1), '[0-9]+') GROUP BY 1
)
SELECT c.week, c.rank, c.artist_id, n.name, c.plays, b.rank AS last_rank,
       (SELECT count(*) FROM chart o WHERE o.artist_id = c.artist_id AND o.week <= c.week)::INTEGER AS weeks
FROM chart c LEFT JOIN chart b ON b.artist_id = c.artist_id AND b.week = c.week - 7
LEFT JOIN names n ON n.item = c.artist_id
