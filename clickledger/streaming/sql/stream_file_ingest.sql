SELECT feed, stat_date, count(DISTINCT file_id) AS file_count, count(*) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(38,6) AS amount
FROM (${delivered_lines})
WHERE verdict = 'accepted'
  AND file_id IN (SELECT min(file_id) FROM feed_files GROUP BY feed, file_name, file_bytes)
GROUP BY ALL
