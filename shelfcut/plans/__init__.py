"""Runnable jobs: compositions of operators over the input tables of a folder."""
