"""Writers for file-based tables and relational databases."""
