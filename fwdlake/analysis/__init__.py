"""Analyses of a measurement campaign. Every function takes DataFrames and returns a DataFrame."""
