-- What a lossless export and import of the event feed must give back: its distinct rows.
SELECT DISTINCT * FROM match_events
