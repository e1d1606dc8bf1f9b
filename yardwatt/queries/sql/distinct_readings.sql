-- One copy of every reading that has a time, with power as reported.
-- uses: finite_readings
SELECT DISTINCT * EXCLUDE (received_at) FROM finite_readings WHERE ts IS NOT NULL
