-- uses: message_texts
SELECT * FROM message_texts
