"""Tests for the shelfgap library."""
