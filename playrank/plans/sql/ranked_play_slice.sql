-- Each listener's last ten plays in event-id order, with 0-based positions in the full list.
WITH e AS (SELECT DISTINCT event_id, user_id, artist_id, update_time FROM play_events),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id) - 1 AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM e
)
SELECT user_id, pos::BIGINT AS pos, event_id, artist_id, update_time FROM r WHERE pos >= n - 10
