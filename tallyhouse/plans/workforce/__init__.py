"""Workforce data: validated loads of CSV deliveries, and tenure and salary reports."""
