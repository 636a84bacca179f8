"""Table readers, writers and stored layouts."""
