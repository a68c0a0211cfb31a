-- The day that the column date_text names, or null.
CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          AND NOT starts_with(date_text, '0000')
     THEN TRY_CAST(date_text AS DATE) END
