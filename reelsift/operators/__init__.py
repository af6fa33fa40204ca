"""Reusable DataFrame -> DataFrame operators.  None of them runs an action or
changes a session setting."""
