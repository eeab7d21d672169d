"""Batch jobs that create, load, repair and publish the stored warehouse."""
