-- The target hours whose load left the normal range.
-- uses: tolerance_band
SELECT * FROM tolerance_band WHERE status IN ('above', 'below')
