-- Aliases whose canonical id is itself an alias.
WITH aliases AS (
WITH t AS (SELECT string_split(line, chr(9)) AS tok FROM alias_lines)
SELECT tok[1]::INTEGER AS alias_id, min(tok[2]::INTEGER) AS canonical_id
FROM t
WHERE len(tok) = 2
  AND regexp_full_match(tok[1], '[0-9]+') AND try_cast(tok[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tok[2], '[0-9]+') AND try_cast(tok[2] AS INTEGER) IS NOT NULL
GROUP BY 1
)
SELECT a.alias_id, a.canonical_id, b.canonical_id AS next_id
FROM aliases a JOIN aliases b ON b.alias_id = a.canonical_id
WHERE a.alias_id <> a.canonical_id
