-- The status and line counts of every release file.
-- uses: release_headers, release_lines
SELECT
    file_id,
    terminal_id,
    status,
    count(line_no) AS data_lines,
    count(line_no) FILTER (fields IS NULL OR len(fields) > len(names)) AS bad_lines,
    count(line_no) FILTER (len(fields) < len(names)) AS short_lines
FROM release_headers LEFT JOIN (FROM release_lines WHERE line_no > 1) USING (file_id)
GROUP BY ALL
