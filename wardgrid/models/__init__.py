"""Regression models stored as tables, fitted and scored for all districts in the same Spark jobs.

Spark ML estimators fit only one model per call, and every district needs seventeen.
"""
