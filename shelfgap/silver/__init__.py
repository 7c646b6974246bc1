"""The conformed (silver) layer: raw tables enriched with typed timestamps, run dates and master data."""
