-- The facts under the standard rules, with the feed that each came from.
SELECT * REPLACE (if(contains(campaign, 'koronavirus'), 'коронавирус', product) AS product)
FROM (${unblocked_rows})
WHERE stat_date >= DATE '2020-03-01' AND stat_date <> DATE '2021-03-18'
