SELECT * FROM match_table
