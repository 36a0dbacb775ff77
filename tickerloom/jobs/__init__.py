"""Batch jobs that collect feeds, prepare the store, load tables and publish reports."""
