"""Batch jobs that apply the operators to warehouse tables. All jobs are safe to rerun."""
