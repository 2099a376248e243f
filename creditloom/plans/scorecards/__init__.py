"""Scorecard development: sampling, binning, feature selection, blending and rule-based segments."""
