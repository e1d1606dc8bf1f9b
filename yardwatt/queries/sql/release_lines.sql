-- The unquoted fields of every non-empty line of the release files; null for a line that ends
-- inside quotes.
WITH texts AS (
    SELECT file_id, [
        line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
        IF line <> ''
    ] AS lines
    FROM release_files
)
SELECT file_id, line_no, CASE
WHEN regexp_full_match(line || ';', '(("([^"]|"")*"([^";][^;]*)?|[^";][^;]*|);)*') THEN [
    if(
        raw ^@ '"',
        replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"')
            || regexp_replace(raw, '^"(?:[^"]|"")*"', ''),
        raw
    )
    FOR raw IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"[^;]*|[^;]*);', 1)
] END AS fields
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
