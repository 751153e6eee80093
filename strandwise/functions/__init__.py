"""Column expressions and task-side array operations on batches of vectors."""
