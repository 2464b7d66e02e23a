"""Naive pure-Python reference implementations of the loads, processing one file, run or row at a time."""
