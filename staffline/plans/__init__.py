"""Runnable jobs and reports: each takes a session and a table folder."""
