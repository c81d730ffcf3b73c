"""Staging, star, reports, checks and the jobs that combine them."""
