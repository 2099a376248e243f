"""Credit default models, scorecards and feature selection.

Row-level data stays in Spark; only model parameters are collected to the driver.
"""
