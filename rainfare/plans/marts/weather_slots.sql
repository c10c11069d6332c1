SELECT * FROM slots
