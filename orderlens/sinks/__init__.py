"""Safe publishing of tables: staged write beside the target, swap only after success."""
