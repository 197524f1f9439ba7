-- Parsed plays, aliased one hop, summed per (user, item).
WITH plays AS (
WITH t AS (
  SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS tok FROM play_lines
)
SELECT tok[1]::INTEGER AS "user", tok[2]::INTEGER AS item, tok[3]::DOUBLE AS rating
FROM t
WHERE len(tok) = 3
  AND regexp_full_match(tok[1], '[0-9]+') AND try_cast(tok[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[2], '[0-9]+') AND try_cast(tok[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[3], '[0-9]+(\.[0-9]+)?')
),
aliases AS (
WITH t AS (SELECT string_split(line, chr(9)) AS tok FROM alias_lines)
SELECT tok[1]::INTEGER AS alias_id, min(tok[2]::INTEGER) AS canonical_id
FROM t
WHERE len(tok) = 2
  AND regexp_full_match(tok[1], '[0-9]+') AND try_cast(tok[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[2], '[0-9]+') AND try_cast(tok[2] AS INTEGER) IS NOT NULL
GROUP BY 1
),
resolved AS (
SELECT p."user", coalesce(a.canonical_id, p.item) AS item, p.rating
FROM plays p LEFT JOIN aliases a ON p.item = a.alias_id
),
snapshot AS (
SELECT "user", item, sum(rating) AS rating FROM resolved GROUP BY 1, 2
)
SELECT * FROM snapshot
