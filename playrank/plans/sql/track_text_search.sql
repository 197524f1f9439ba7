-- Tracks whose title contains "echo" (the trimmed term), case-sensitive.
SELECT id, music_name, 'substring' AS mode FROM tracks WHERE contains(music_name, 'echo')
