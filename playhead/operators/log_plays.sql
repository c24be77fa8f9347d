-- The raw log's counted plays.
-- uses: log_arrivals
SELECT * FROM log_arrivals WHERE event_type = 'PLAY' AND first_of_type
