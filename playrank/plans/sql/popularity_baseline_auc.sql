-- Exact per-user AUC of total-training-plays scores against all non-held-out items.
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
),
split AS (
  SELECT *, ('0x' || substr(md5(concat_ws(':', 42, "user", item)), 1, 8))::BIGINT % 10 = 0 AS held FROM snapshot
),
score AS (
  SELECT u.item, coalesce(sum(CASE WHEN NOT s.held THEN s.rating END), 0)::DOUBLE AS score
  FROM (SELECT DISTINCT item FROM snapshot) u LEFT JOIN split s ON s.item = u.item GROUP BY u.item
),
pos AS (SELECT s."user", s.item, sc.score FROM split s JOIN score sc USING (item) WHERE s.held),
n_all AS (SELECT count(*) AS n FROM score),
per AS (
  SELECT p."user", count(*) AS positives,
         sum((SELECT count(*) FROM score sc WHERE sc.score < p.score)
             - (SELECT count(*) FROM pos q WHERE q."user" = p."user" AND q.score < p.score)) AS wins
  FROM pos p GROUP BY p."user"
)
SELECT "user", positives::BIGINT AS positives, ((SELECT n FROM n_all) - positives)::BIGINT AS negatives,
       wins::DOUBLE / (positives * ((SELECT n FROM n_all) - positives)) AS auc
FROM per WHERE (SELECT n FROM n_all) - positives > 0
