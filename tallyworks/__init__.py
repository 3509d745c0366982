"""Spark jobs for the back office of a services business: time tracking, issues, billing, CRM and pages."""

__version__ = "0.1.0"
