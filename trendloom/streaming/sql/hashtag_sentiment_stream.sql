-- uses: window_moods
SELECT * FROM window_moods
