"""Diagnostic reports with the detailed evidence behind alerts and suggested corrective actions."""
