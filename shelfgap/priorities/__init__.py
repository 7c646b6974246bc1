"""Store and category priorities, the two weights in an alert's severity score."""
