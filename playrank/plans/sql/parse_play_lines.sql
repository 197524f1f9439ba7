-- Play-count export lines with exactly three single-space tokens after trailing spaces are removed.
WITH t AS (
  SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM play_lines
)
SELECT tok[1]::INTEGER AS "user", tok[2]::INTEGER AS item, tok[3]::DOUBLE AS rating
FROM t
WHERE len(tok) = 3
  AND regexp_full_match(tok[1], '[0-9]+') AND try_cast(tok[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[2], '[0-9]+') AND try_cast(tok[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[3], '[0-9]+(\.[0-9]+)?')
