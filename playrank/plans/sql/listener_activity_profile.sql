-- Per listener activity; a play is late when an earlier-arrived play has a later time.
WITH e AS (SELECT DISTINCT event_id, user_id, artist_id, music_id, update_time FROM play_events),
m AS (
  SELECT *, max(update_time) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM e
)
SELECT user_id, count(*)::BIGINT AS plays, count(DISTINCT artist_id)::BIGINT AS artists,
       count(DISTINCT music_id)::BIGINT AS tracks, min(update_time) AS first_play, max(update_time) AS last_play,
       count(*) FILTER (WHERE update_time IS NOT NULL AND update_time < prior_max)::BIGINT AS late_plays
FROM m GROUP BY 1
