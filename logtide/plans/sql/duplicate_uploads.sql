SELECT first(file_id ORDER BY uploaded_at, file_id) AS first_file_id, count(*) AS copies,
       count(DISTINCT path) AS paths, octet_length(body) AS bytes
FROM text_uploads GROUP BY body HAVING count(*) > 1
