"""Source readers (Parquet tables, stock files, database tables) and versioned table writes."""
