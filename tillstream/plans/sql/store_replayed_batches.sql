SELECT * FROM v_replays
