-- include _latest_events
SELECT * FROM latest_events
