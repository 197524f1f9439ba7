-- Each listener's three most played canonical artists, ties to the smaller id.
WITH aliases AS (
WITH t AS (SELECT string_split(line, chr(9)) AS tok FROM alias_lines)
SELECT tok[1]::INTEGER AS alias_id, min(tok[2]::INTEGER) AS canonical_id
FROM t
WHERE len(tok) = 2
  AND regexp_full_match(tok[1], '[0-9]+') AND try_cast(tok[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[2], '[0-9]+') AND try_cast(tok[2] AS INTEGER) IS NOT NULL
GROUP BY 1
), plays AS (
  SELECT e.user_id, coalesce(a.canonical_id, e.artist_id) AS artist_id
  FROM (SELECT DISTINCT event_id, user_id, artist_id FROM play_events WHERE artist_id IS NOT NULL) e
  LEFT JOIN aliases a ON e.artist_id = a.alias_id
), counts AS (
  SELECT user_id, artist_id, count(*) AS plays FROM plays GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id ASC) AS rank FROM counts
)
SELECT user_id, rank::INTEGER AS rank, artist_id, plays::BIGINT AS plays FROM ranked WHERE rank <= 3
