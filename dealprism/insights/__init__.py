"""Analyses of campaigns, deals and attribution for dashboards and analysts.

Analyses based on a rollup or on exposed deals accept that input as a DataFrame, so it can be either
read from stored tables or computed from the raw tables.
"""
