"""The persisted alert table and the analyses that depend only on it."""
