-- Parsed start and matched layout of every distinct promotion start text.
WITH texts AS (
    SELECT DISTINCT promotion_start_date AS raw_text FROM promotions WHERE promotion_start_date IS NOT NULL
), parsed AS (
    SELECT raw_text,
           CASE WHEN regexp_full_match(raw_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(raw_text, '%Y-%m-%d') END AS a,
           CASE WHEN regexp_full_match(raw_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(raw_text, '%d/%m/%Y') END AS b,
           CASE WHEN regexp_full_match(raw_text, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(raw_text, '%Y/%m/%d') END AS c
    FROM texts
)
SELECT raw_text,
       coalesce(a, b, c) AS start_ts,
       CASE WHEN a IS NOT NULL THEN 'yyyy-MM-dd' WHEN b IS NOT NULL THEN 'dd/MM/yyyy' WHEN c IS NOT NULL THEN 'yyyy/MM/dd' END AS matched_format
FROM parsed
