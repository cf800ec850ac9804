"""Readers and writers: roster CSV, landed event files, staging and dimension tables."""
