SELECT * FROM team_table
