-- uses: window_documents
SELECT * FROM window_documents
