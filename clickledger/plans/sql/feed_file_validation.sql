SELECT file_id, feed, max(verdict) FILTER (line_no = 1) AS status,
       count(*) FILTER (verdict = 'accepted') AS accepted_lines,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape_lines,
       count(*) FILTER (verdict = 'bad_date') AS bad_date_lines,
       count(*) FILTER (verdict = 'bad_number') AS bad_number_lines,
       nullif(first_id, file_id) AS repeat_of
FROM (${delivered_lines})
JOIN (
    SELECT file_id, min(file_id) OVER (PARTITION BY feed, file_name, file_bytes) AS first_id
    FROM feed_files
) USING (file_id)
GROUP BY file_id, feed, first_id
