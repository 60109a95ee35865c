SELECT * FROM v_intervals
