-- One row per distinct play event.
SELECT DISTINCT event_id, user_id, artist_id, music_id, update_time FROM play_events
