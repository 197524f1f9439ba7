-- Distinct plays in the whole UTC days 2018-01-01 .. 2018-01-31.
SELECT DISTINCT event_id, user_id, artist_id, music_id, update_time
FROM play_events
WHERE update_time >= TIMESTAMPTZ '2018-01-01 00:00:00+00' AND update_time < TIMESTAMPTZ '2018-02-01 00:00:00+00'
