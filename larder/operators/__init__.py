"""Operators: functions from donation DataFrames to result DataFrames."""
