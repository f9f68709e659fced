"""Reusable DataFrame transforms shared by jobs and reports."""
