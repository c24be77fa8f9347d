-- The history's counted plays.
-- uses: history_arrivals
SELECT * FROM history_arrivals WHERE event_type = 'PLAY' AND first_of_type
