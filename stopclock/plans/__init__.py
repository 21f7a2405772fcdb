"""Batch jobs that apply the operators and keep the warehouse tables up to date."""
