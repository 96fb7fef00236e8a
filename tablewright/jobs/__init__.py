"""Batch jobs: entry points that apply the plans and write their results to given locations."""
