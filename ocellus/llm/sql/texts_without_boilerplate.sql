WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT row_no, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), judged AS (
    SELECT row_no, line, place, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS removed
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM numbered)
), rebuilt AS (
    SELECT row_no,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
           count(*) AS n_lines,
           count(*) FILTER (removed) AS n_removed
    FROM judged
    GROUP BY row_no
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM texts LEFT JOIN rebuilt USING (row_no)
