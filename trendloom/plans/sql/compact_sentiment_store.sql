-- uses: newest_moods
SELECT * FROM newest_moods
