SELECT * FROM ({{operators/opening_span}}) WHERE open_slots >= 2
