-- The digest from the relation numbered (section_no, row_no, keys, figures).
SELECT section_no, title, row_no::INT AS row_no,
       keys || [if(figure[2], [${cents_text} FOR x IN [figure[1]]][1],
                              [${whole_text} FOR x IN [figure[1]]][1])
                FOR figure IN figures] AS cells
FROM numbered
JOIN (VALUES
    (1, 'динамика', 14),
    (2, 'динамика яндекс', 14),
    (3, 'динамика google', 14),
    (4, 'по неделям', NULL),
    (5, 'по месяцам', NULL),
    (6, 'по источникам за месяц', NULL),
    (7, 'по продуктам за день/месяц', 20),
    (8, 'по НД кампаниям за вчера', 25),
    (9, 'по кампаниям за вчера\за 7 дней', 50)
) sections (section_no, title, row_limit) USING (section_no)
WHERE row_no <= coalesce(row_limit, row_no)
