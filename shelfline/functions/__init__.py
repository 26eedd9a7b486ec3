"""Column expressions: date reading, money arithmetic and display labels."""
