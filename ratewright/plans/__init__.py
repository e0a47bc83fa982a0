"""Multi-step jobs that persist their results.

Each job takes DataFrames and an output directory. Outputs are published together and atomically, so a rerun
replaces them and an interrupted run leaves the previous version in place.
"""
