"""Reusable DataFrame operators: audits, history, lookups, facts, graphs and sketches."""
