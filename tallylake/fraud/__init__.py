"""Fraud analysis: rules, late-arriving labels, transfer networks and scoring."""
