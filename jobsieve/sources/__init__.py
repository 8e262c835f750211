"""Readers for landed data: tables, feed responses, HTML pages and exports."""
