"""Datasets for the planner dashboard: digests, trends, the heatmap, regional rollups and the drill-down."""
