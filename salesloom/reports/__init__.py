"""Reporting views, filter-aware measures, report pages and commercial KPIs."""
