"""Batch jobs that execute plans and write the results to the warehouse. Every job is safe to rerun after a failure."""
