"""Readers for landed inputs: API pages, index pages and workbooks."""
