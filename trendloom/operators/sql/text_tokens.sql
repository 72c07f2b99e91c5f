-- uses: word_stems
text_tokens AS (SELECT text, place, word, stem AS token FROM text_words JOIN word_stems USING (word))
