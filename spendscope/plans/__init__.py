"""Jobs: each reads the landed tables under a source folder and runs one report or writes one table."""
