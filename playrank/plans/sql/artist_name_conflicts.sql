-- Artist ids parsed with more than one distinct name.
WITH artists AS (
WITH t AS (
  SELECT line, strpos(line, chr(9)) AS p FROM artist_lines
), s AS (
  SELECT substr(line, 1, p - 1) AS id_tok, substr(line, p + 1) AS rest FROM t WHERE p > 0
)
SELECT id_tok::INTEGER AS item,
       regexp_replace(regexp_replace(rest, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS name
FROM s
WHERE regexp_full_match(id_tok, '[0-9]+') AND try_cast(id_tok AS INTEGER) IS NOT NULL
)
SELECT item, count(*)::BIGINT AS lines, list_sort(list_distinct(list(name))) AS names
FROM artists GROUP BY item HAVING count(DISTINCT name) > 1
