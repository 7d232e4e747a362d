-- The distinct rows of the event feed.
SELECT DISTINCT * FROM match_events
