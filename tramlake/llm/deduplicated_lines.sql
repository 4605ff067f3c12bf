WITH split AS (
    SELECT doc_id, text, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number FROM split
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER own AS last_line,
           [line, lead(line) OVER own, lead(line, 2) OVER own] AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS text, count(*) AS n_lines
    FROM lines
    WHERE NOT EXISTS (
        SELECT 1 FROM later
        WHERE later.doc_id = lines.doc_id AND number BETWEEN first_line AND last_line
    )
    GROUP BY doc_id
)
SELECT doc_id,
       CASE WHEN split.text IS NOT NULL THEN coalesce(remaining.text, '') END AS text,
       len(parts) AS n_lines,
       len(parts) - coalesce(remaining.n_lines, 0) AS n_removed_lines
FROM split LEFT JOIN remaining USING (doc_id)
