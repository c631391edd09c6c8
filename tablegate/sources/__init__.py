"""Readers and writers: workbooks, exchange documents, delimited text and relational databases."""
