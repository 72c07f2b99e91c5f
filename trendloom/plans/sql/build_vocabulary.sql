-- uses: vocabulary
SELECT * FROM vocabulary
