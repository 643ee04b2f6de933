"""Readers for input tables, uploaded workbooks, saved page files and workers' JSON records."""
