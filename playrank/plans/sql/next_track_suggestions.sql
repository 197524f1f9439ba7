-- The five tracks that most listeners played within 30 minutes after each track.
WITH plays AS (
  SELECT DISTINCT event_id, user_id, music_id, update_time FROM play_events
  WHERE update_time IS NOT NULL AND music_id IN (SELECT id FROM tracks)
), pairs AS (
  SELECT user_id, music_id AS next_id, update_time, lag(music_id) OVER w AS track_id, lag(update_time) OVER w AS before
  FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY update_time, event_id)
), counts AS (
  SELECT track_id, next_id, count(DISTINCT user_id)::BIGINT AS listeners, count(*)::BIGINT AS times
  FROM pairs WHERE track_id <> next_id AND update_time <= before + INTERVAL 30 MINUTE GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY listeners DESC, times DESC, next_id)::INTEGER AS rank FROM counts
)
SELECT r.track_id, r.rank, r.next_id, t.music_name, r.listeners, r.times
FROM ranked r JOIN tracks t ON t.id = r.next_id WHERE r.rank <= 5
