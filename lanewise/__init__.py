"""Lanewise measures on-time, in-full (OTIF) delivery from daily logistics feeds using Spark."""

__version__ = "0.1.0"
