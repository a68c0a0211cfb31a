-- One row per non-empty line of every delivered file, and one for a file without any.
-- The header has line_no 1; its verdict is the file's status.
WITH formats (feed, required, counts, amount) AS (VALUES
    ('direct',
     ['Date', 'CampaignName', 'Device', 'источник', 'поиск/сеть', 'продукт', 'Impressions', 'Clicks', 'Cost'],
     ['Impressions', 'Clicks'], 'Cost'),
    ('ga',
     ['Date', 'CampaignName', 'Device', 'источник', 'поиск/сеть', 'продукт', 'SourceMedium',
      'gaimpressions', 'gaClicks', 'gaCost'],
     ['gaimpressions', 'gaClicks'], 'gaCost'),
    ('crm',
     ['Date', 'CampaignName', 'goal', 'transactions', 'transaction_revenue'],
     ['goal', 'transactions'], 'transaction_revenue')
),
decoded AS (
    SELECT file_id, feed,
           CASE WHEN feed = 'ga' THEN regexp_replace(decode(file_bytes), '^\x{FEFF}', '')
           ELSE array_to_string([
               -- Windows-1251: ASCII, then the 64 characters listed, then А to я.
               CASE WHEN byte < 128 THEN chr(byte)
                    WHEN byte >= 192 THEN chr(byte - 192 + unicode('А'))
                    ELSE ('ЂЃ‚ѓ„…†‡€‰Љ‹ЊЌЋЏђ‘’“”•–—' || chr(65533) || '™љ›њќћџ' || chr(160)
                          || 'ЎўЈ¤Ґ¦§Ё©Є«¬' || chr(173) || '®Ї°±Ііґµ¶·ё№є»јЅѕї')[byte - 127] END
               FOR byte IN [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(file_bytes), '..')]
           ], '') END AS content
    FROM feed_files
),
lines AS (
    SELECT file_id, feed, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT *, if(len(filled) > 0, filled, [NULL]) AS texts
        FROM (
            SELECT *, [x FOR x IN regexp_split_to_array(content, '\r?\n') IF x <> ''] AS filled
            FROM decoded
        )
    )
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ';', '(("([^"]|"")*"|[^";][^;]*|);)+') THEN [
                  if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
                  FOR x IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1)
              ] END AS fields
    FROM lines
),
headed AS (
    SELECT *, first_value(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header,
           [if(x IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan'), NULL, x) FOR x IN fields] AS cells
    FROM split LEFT JOIN formats USING (feed)
),
bound AS (
    SELECT *, cells[list_position(header, 'Date')] AS written_date,
           if(feed = 'ga', replace(written_date, ' 00:00:00', ''), written_date) AS date_text,
           [cells[list_position(header, x)] FOR x IN counts] AS count_texts,
           cells[list_position(header, amount)] AS amount_text
    FROM headed
),
typed AS (
    SELECT *, ${valid_day} AS stat_date,
           [if(regexp_full_match(x, '-?([0-9]+(\.0*)?|\.0+)'), TRY_CAST(x AS BIGINT), NULL)
            FOR x IN count_texts] AS count_values,
           if(regexp_full_match(amount_text, '-?([0-9]+(\.[0-9]{0,6}0*)?|\.[0-9]{1,6}0*)'),
              TRY_CAST(amount_text AS DECIMAL(18,6)), NULL) AS amount_value
    FROM bound
)
SELECT file_id, feed, line_no,
       CASE WHEN required IS NULL THEN 'unknown_feed'
            WHEN line IS NULL THEN 'empty'
            WHEN header IS NULL OR NOT list_has_all(header, required) THEN 'bad_header'
            WHEN line_no = 1 THEN 'ok'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN stat_date IS NULL THEN 'bad_date'
            WHEN list_count(count_values) < if(feed = 'crm', 2, list_count(count_texts))
                 OR (amount_text IS NOT NULL AND amount_value IS NULL) THEN 'bad_number'
            ELSE 'accepted' END AS verdict,
       written_date, stat_date,
       cells[list_position(header, 'CampaignName')] AS campaign,
       cells[list_position(header, 'Device')] AS device,
       cells[list_position(header, 'источник')] AS traffic_source,
       cells[list_position(header, 'поиск/сеть')] AS placement,
       cells[list_position(header, 'продукт')] AS product,
       cells[list_position(header, 'SourceMedium')] AS source_medium,
       count_values[1] AS first_count, count_values[2] AS second_count, amount_value AS amount
FROM typed
