"""Reusable table operators built from Spark DataFrame primitives."""
