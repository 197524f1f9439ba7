-- Distinct listeners and plays per UTC day of play.
SELECT (update_time AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT user_id)::BIGINT AS listeners,
       count(*)::BIGINT AS plays
FROM (SELECT DISTINCT event_id, user_id, update_time FROM play_events WHERE update_time IS NOT NULL)
GROUP BY 1
