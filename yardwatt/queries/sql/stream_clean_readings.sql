-- Once every reading has arrived, the stream has stored the batch result.
-- uses: clean_readings
SELECT * FROM clean_readings
