-- The history's counted bufferings.
-- uses: history_arrivals
SELECT * FROM history_arrivals WHERE event_type = 'BUFFERING' AND first_of_type
