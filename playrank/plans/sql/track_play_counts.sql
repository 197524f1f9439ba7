-- Plays per catalogue track, with the track's canonical artist.
WITH aliases AS (
WITH t AS (SELECT string_split(line, chr(9)) AS tok FROM alias_lines)
SELECT tok[1]::INTEGER AS alias_id, min(tok[2]::INTEGER) AS canonical_id
FROM t
WHERE len(tok) = 2
  AND regexp_full_match(tok[1], '[0-9]+') AND try_cast(tok[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[2], '[0-9]+') AND try_cast(tok[2] AS INTEGER) IS NOT NULL
GROUP BY 1
), counts AS (
  SELECT music_id, count(*) AS plays FROM (SELECT DISTINCT event_id, music_id FROM play_events) GROUP BY 1
)
SELECT t.id, t.music_name, coalesce(a.canonical_id, t.artist_id) AS artist_id,
       coalesce(c.plays, 0)::BIGINT AS plays
FROM tracks t LEFT JOIN aliases a ON t.artist_id = a.alias_id LEFT JOIN counts c ON c.music_id = t.id
