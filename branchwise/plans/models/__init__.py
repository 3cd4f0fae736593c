"""Predictions, segments and review lists learned from the organisation's history."""
