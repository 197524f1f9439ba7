-- Tracks titled exactly "Echo" (the only criterion given with a non-empty value).
SELECT id, music_name, music_length, artist_id, artist_name, img_path FROM tracks WHERE music_name = 'Echo'
