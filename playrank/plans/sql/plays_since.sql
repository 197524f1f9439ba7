-- One unit rating per distinct event after the cut-off with a non-null artist, artist as stored.
SELECT DISTINCT event_id, user_id AS "user", artist_id AS item, 1.0::DOUBLE AS rating
FROM play_events
WHERE update_time > TIMESTAMPTZ '2018-01-16 00:00:00+00' AND artist_id IS NOT NULL
