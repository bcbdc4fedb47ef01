"""Sources: tables, text folders, topics and in-memory records, as batch or streaming frames."""
