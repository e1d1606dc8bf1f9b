-- The distinct stored readings, and those that only the release files have.
-- uses: distinct_readings, ingest_release_files
SELECT * EXCLUDE (file_id, received_at), first(file_id ORDER BY received_at NULLS FIRST, file_id)
    AS file_id
FROM (
    FROM distinct_readings
    UNION ALL BY NAME
    SELECT typed.*, received_at
    FROM ingest_release_files AS typed JOIN release_files USING (file_id)
    WHERE ts IS NOT NULL
)
GROUP BY ALL
