"""The nine detection rules that produce scored findings from allocator runs. See `registry` for the list."""
