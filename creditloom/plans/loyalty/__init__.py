"""Earn and burn features and default models from the ledger of a loyalty partner."""
