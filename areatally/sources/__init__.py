"""Readers and writers: raw tables, count files, sheets, shapes and files."""
