-- Tracks with a null, aliased or unknown artist or an unparseable "m:ss" length.
WITH aliases AS (
WITH t AS (SELECT string_split(line, chr(9)) AS tok FROM alias_lines)
SELECT tok[1]::INTEGER AS alias_id, min(tok[2]::INTEGER) AS canonical_id
FROM t
WHERE len(tok) = 2
  AND regexp_full_match(tok[1], '[0-9]+') AND try_cast(tok[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[2], '[0-9]+') AND try_cast(tok[2] AS INTEGER) IS NOT NULL
GROUP BY 1
), artists AS (
WITH t AS (
  SELECT line, strpos(line, chr(9)) AS p FROM artist_lines
), s AS (
  SELECT substr(line, 1, p - 1) AS id_tok, substr(line, p + 1) AS rest FROM t WHERE p > 0
)
SELECT id_tok::INTEGER AS item,
       regexp_replace(regexp_replace(rest, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS name
FROM s
WHERE regexp_full_match(id_tok, '[0-9]+') AND try_cast(id_tok AS INTEGER) IS NOT NULL
), known AS (SELECT DISTINCT item FROM artists),
t AS (
  SELECT tr.id, tr.artist_id, tr.music_length, a.canonical_id,
         coalesce(a.canonical_id, tr.artist_id) AS resolved,
         coalesce(regexp_full_match(tr.music_length, '[0-9]{1,2}:[0-5][0-9]'), false) AS len_ok
  FROM tracks tr LEFT JOIN aliases a ON tr.artist_id = a.alias_id
), p AS (
  SELECT id, list_filter([
           CASE WHEN artist_id IS NULL THEN 'null_artist' END,
           CASE WHEN canonical_id IS NOT NULL THEN 'alias_artist' END,
           CASE WHEN artist_id IS NOT NULL AND resolved NOT IN (SELECT item FROM known) THEN 'unknown_artist' END,
           CASE WHEN NOT len_ok THEN 'bad_length' END], lambda x: x IS NOT NULL) AS problems,
         CASE WHEN len_ok THEN split_part(music_length, ':', 1)::INTEGER * 60 + split_part(music_length, ':', 2)::INTEGER END AS length_seconds
  FROM t
)
SELECT id, problems, length_seconds::INTEGER AS length_seconds FROM p WHERE len(problems) > 0
