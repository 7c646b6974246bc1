"""Multi-step jobs run by a scheduler: bootstrap, load and refresh cycle, refresh and backfill."""
